"""Substring deduplication against a brute-force count of word windows."""

import random

import pytest

from trafficpulse.llm.repeats import level_lengths, remove_repeats

SCHEMA = "doc_id bigint, text string, found string, hash int"


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i:i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), kept.decode()))
    return sorted(out, key=str)


def invented_documents():
    """Texts made up for the test: shared passages, copies, loops of one word, odd white space."""
    rnd = random.Random(5)
    word = lambda: rnd.choice("the of and a to in on at it as".split()) if rnd.random() < .5 else f"w{rnd.randrange(3000)}"
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 30, 60, 200)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rnd.randrange(60))]
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(words) + 1)
            words[at:at] = rnd.choice(passages)
        rows.append((i * 7 % 150 - 20, rnd.choice([" ", "\n", "\t ", "\r\n"]).join(words)))
    rows += [(500, rows[3][1]), (501, rows[3][1]), (501, rows[3][1]), (600, None), (601, ""), (602, " \n"),
             (None, rows[3][1]), (700, "so " * 40), (701, "so " * 14), (702, "é x " * 20),
             (703, "é x " * 13), (704, "y" * 5000 + " z" * 20), (705, "y" * 5000 + " z" * 20)]
    return rows


@pytest.mark.parametrize("window,shortest", [(13, 7), (13, 3), (30, 4), (5, 9)])
def test_equals_brute_force(spark, window, shortest):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in remove_repeats(docs, window=window, shortest=shortest).collect()]
    assert sorted(got, key=str) == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lengths_double_up_to_the_window():
    assert level_lengths(13, 7) == [7, 13]
    assert level_lengths(50, 7) == [7, 14, 28, 50]
    assert level_lengths(5, 9) == [5]
