"""The prefix trie against one built by inserting every conversation turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from trafficpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, name string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def inserted(conversations):
    """conversations: id to list of (role, text).  Rows as the operator returns them."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv)

    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
    return sorted(
        (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), *totals[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("longest, stretch_bits", [(0, 12), (1, 12), (9, 12), (40, 2), (70, 0)])
def test_equals_insertion(spark, longest, stretch_bits):
    rnd = random.Random(longest)
    # Chat turns made up for the test, from few words so that prefixes are shared.
    said = {c: [(rnd.choice("ua"), rnd.choice(["", "hi", "hi you", "a b c"])) for _ in range(rnd.randrange(longest + 1))]
            for c in rnd.sample(range(10**6), 60)}
    for c in list(said)[:20]:
        said[c + 10**7] = said[c] + said[c][:rnd.randrange(3)]
    rows = [(c, 3 * i - 20, r, t, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id bigint")
    out = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, stretch_bits)
    assert out.columns == COLUMNS
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == inserted(said)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", None), (1, 2, "u", None, None), (1, 2, "u", None, None), (2, 0, "", "first", None),
            (2, 5, "u", "", None), (3, 7, "u", "word " * 50_000, None), (None, 1, "u", "no conversation", None)]
    out = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = {1: [("", "first"), ("u", ""), ("u", "")], 2: [("", "first"), ("u", "")], 3: [("u", "word " * 50_000)]}
    assert sorted(map(tuple, out), key=lambda r: r[:2]) == inserted(expected)


def test_no_rows(spark):
    out = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert out.columns == COLUMNS and out.collect() == []
