"""Toxicity and language models by held-out accuracy; page texts by known articles."""

import itertools
import random
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficpulse.llm import jobs
from trafficpulse.llm.html_text import extract_main_text, main_text
from trafficpulse.llm.language_crf import fit, forward_backward, identify_languages, label_words, learn_languages
from trafficpulse.llm.toxicity import learn_toxicity, score_toxicity, text_features


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_toxicity_on_held_out_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = jobs.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= .6 * len(toxic)
    assert sum(r.predicted for r in clean) <= .02 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1, 2.0), (2, "", 1, 2.0), (None, "x " * 100_000, None, None), (2, "", 1, 2.0)],
                                 "doc_id bigint, text string, hits int, score double")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int")
    for data, marks in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        out = score_toxicity(data, learn_toxicity(data, marks))
        assert out.columns == docs.columns
        assert [r.score for r in out.collect()] == [0.0] * data.count()


def test_document_with_both_labels_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (1, 0)], "doc_id bigint, toxic int")
    assert learn_toxicity(docs, labels).base_rate == 1.0


def test_features_see_aim_and_disguise():
    # Insults made up for the test.
    near, far = text_features("you are a moron", {"moron"}, set()), text_features("moron a b c d e f you", {"moron"}, set())
    assert near[4] > 0 and far[4] == 0
    hidden = text_features("what an 1d10t, m0ron!", {"moron"}, set())
    assert hidden[0] == 1 and hidden[7] > 0


def test_languages_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = jobs.languages(spark, tables).join(docs.select("doc_id", "lang", "text"), "doc_id").where(
        F.col("held_out") & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= .95 * len(rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "12 !", "x"), (3, "", None), (None, "the cat", "en"), (4, "the cat", "en"),
                                  (5, "der Hund", "de"), (5, "der Hund", "de")], "doc_id bigint, text string, lang string")
    got = identify_languages(docs, learn_languages(docs)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "en"), ("5", "de"), ("5", "de"), ("None", "en")]
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_words_of_switching_text():
    english, german = "the dog and the cat were in the house with them".split(), "der hund und die katze waren in dem haus mit ihnen".split()
    model = fit([("en", english), ("de", german)] * 60, length=11)
    (labels,) = label_words(["the dog and the cat der hund und die katze"], model)
    assert [lang for _, lang in labels] == ["en"] * 5 + ["de"] * 5


# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies on this site for many reasons, please agree to all of them now.</div>
%s<aside>Also read this</aside><section id="comments"><p>First! A long comment by a reader, with opinions.</p></section>
<form><label>Mail</label><input name=m></form><script>var a="<p>no</p>";</script><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div id=content>", "</div>"), ("<main><div>", "</div></main>")])
def test_article_without_page_furniture(tags):
    title = "<h1>Caf&eacute; &amp; more</h1>"
    if "article" in tags[0]:
        title = f'<div class="post-header">{title}</div>'
    body = (title + "<p>First <b>bo</b>ld   text,\nwith a <a href=x>link</a> in it and more words.<br>Next line"
            "<p>Second paragraph, unclosed, goes on for a while as text does.<div class=ad>Buy!</div><ul><li>One item<li>Two items</ul>")
    assert main_text(PAGE % (tags[0] + body + tags[1])) == (
        "Café & more First bold text, with a link in it and more words. Next line "
        "Second paragraph, unclosed, goes on for a while as text does. One item Two items")


# Sentences made up for the tests below.
STORY = "".join(f"<p>Sentence {i} of the story tells what happened on that day in the old harbour.</p>" for i in range(4))
TOLD = " ".join(f"Sentence {i} of the story tells what happened on that day in the old harbour." for i in range(4))


@pytest.mark.parametrize("start", ["<body>", "<body class=page>", "<div>", "<noscript><img src=x></noscript><body>"])
def test_head_without_end_tag(start):
    assert main_text(f"<!DOCTYPE html><html><head><meta charset=utf-8><title>No</title><style>p{{}}</style>{start}{STORY}") == TOLD
    assert main_text("<head><title>No</title>Only words") == "Only words"


@pytest.mark.parametrize("tag", [
    'div class="content has-sidebar"', 'article class="post comments-open"', 'div class="post comments-open"',
    'div class="content-sidebar-wrap"', 'div id="page" class="overflow-hidden"', 'div class="layout-sidebar"'])
@pytest.mark.parametrize("story, told", [(STORY, TOLD), (STORY[:STORY.index("</p>") + 4], TOLD[:TOLD.index(".") + 1])])
def test_wrapper_named_like_page_furniture(tag, story, told):
    comments = "<section id=comments>" + "<p>A long comment by a reader, with many opinions on it.</p>" * 8 + "</section>"
    side = "<div class=sidebar><p>Also read this</p></div>"
    end = tag.split()[0]
    assert main_text(PAGE % f"<{tag}>{story}{side}</{end}>") == told
    assert main_text(PAGE % f"<{tag}><div>{story}</div>{side}{comments}</{end}>") == told


def test_comments_longer_than_the_text():
    comments = "<div class=comments>" + "<p>A long comment by a reader, with many opinions on it.</p>" * 20 + "</div>"
    assert main_text(PAGE % f"<div>{STORY}</div>{comments}") == TOLD


def test_deeply_nested_page_takes_linear_time():
    depth, started = 200_000, time.process_time()
    assert main_text("<div>" * depth + "<p>Told in full." + "</div>" * depth) == "Told in full."
    assert time.process_time() - started < 60


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>" * 3000 + "deep"), (5, "<div>" * 3000 + "deep"), (6, "<![CDATA[ x"), (6, "</p></b>&#0;")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id bigint, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert [texts[i] for i in range(1, 6)] == ["", "", "plain words", "deep", "deep"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_forward_backward_sums_over_all_label_paths():
    rnd = np.random.default_rng(3)
    lengths, moves = np.array([4, 1, 5]), rnd.normal(size=(3, 3))
    scores = rnd.normal(size=(lengths.sum(), 3)) * 2
    got, _ = forward_backward(scores, lengths, moves)
    start = 0
    for n in lengths:
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[start + i, j] for i, j in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            expected[range(n), path] += weight
        assert np.allclose(got[start:start + n], expected / expected.sum(axis=1, keepdims=True))
        start += n


def test_every_letter_of_long_words_and_every_language_counts(spark):
    """Made-up languages without spaces, which differ only in the middle of each text."""
    rnd = random.Random(2)
    text = lambda letters: "abcdefgh" + "".join(rnd.choice(letters) for _ in range(60)) + "abcdefgh"
    languages = {f"l{i:03d}": [chr(0x4E00 + i * 3 + j) for j in range(3)] for i in range(210)}
    docs = spark.createDataFrame([(i * 1000 + k, text(letters), lang) for i, (lang, letters) in enumerate(languages.items())
                                  for k in range(6)], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 1000 > 0"))
    assert model.languages == sorted(languages)
    tried = docs.where("doc_id % 1000 = 0")
    found = identify_languages(tried, model).join(tried, "doc_id").where("lang = lang_pred").count()
    assert found >= 200
