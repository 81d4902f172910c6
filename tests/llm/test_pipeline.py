"""The stages one after the other on small documents with odd rows."""

import random

import corpus_pipeline
import pytest


@pytest.fixture()
def folder(spark, tmp_folder):
    rnd = random.Random(7)
    words = lambda n, lang: " ".join(f"{lang}{rnd.randrange(5000)}" for _ in range(n))
    passage = words(60, "en")
    rows = []
    for i in range(200):                                  # texts made up for the test
        lang = rnd.choice(["en", "en", "en", "de", None])
        text = words(rnd.randrange(30, 120), lang)
        rows.append((i, text.replace(" ", " vilewretch ", 2) if i % 8 == 0 else text, lang, f"s{i % 3}"))
    rows += [(300, rows[1][1], "en", "s0"), (301, words(40, "en") + " " + passage, "en", "s0"),
             (302, words(40, "en") + " " + passage, "en", "s0"), (303, None, None, None), (304, "", "en", "s0"), (None, "no id", "en", "s1")]
    # The last four columns have names that the stages use for their own.
    spark.createDataFrame([(i, t, lang, s, len(t or ""), *[f"{c}{i}" for c in "dces"]) for i, t, lang, s in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                          "domain string, copies string, epoch string, score string").write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(160)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_folder}/labels.parquet")
    return tmp_folder, {i: t for i, t, _, _ in rows}, passage


def test_stages(spark, folder):
    path, texts, passage = folder
    out = corpus_pipeline.run(spark, path).collect()
    kept = {r.doc_id: r for r in out}
    assert not [i for i in kept if i is not None and i < 200 and i % 8 == 0]           # toxic
    assert {i for i in range(200) if i % 8} | {301, 302, None} <= set(kept) and 300 not in kept
    assert passage in kept[301].text and passage not in kept[302].text
    assert all(r.text == texts[i] for i, r in kept.items() if i != 302)
    assert all((r.domain, r.copies, r.epoch, r.score) == tuple(f"{c}{r.doc_id}" for c in "dces") for r in out)
    assert all(r.n_tokens * 4 == len(r.token_ids) and r.n_chars == len(r.text or "") for r in out)


def test_empty_table(spark, folder):
    path = folder[0]
    empty = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).collect() == []
