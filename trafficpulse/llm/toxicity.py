"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are the density of lexicon words, how near they stand to words that address the
reader, and the rates of capitals, exclamation marks and obfuscated spellings.  The lexicon is
learned: words and word beginnings that labelled toxic texts use and clean ones don't.  An
isotonic fit on texts the trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.storage import cut_lineage

FEATURES = ["hits", "hit_density", "stem_hits", "stem_density", "aimed_density", "capitals", "shouting", "obfuscated"]
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta "
                          "tes vous votre vos tú ti tus usted ustedes vosotros vuestro".split())
#: Digits and signs that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
STEM_LETTERS = (4, 5, 6)
NEAR_WORDS = 5
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<!\w)[^\W\d_]+(?:[013457@$*]+[^\W\d_]+)+(?!\w)")
_NOT_CAPITAL = bytes(set(range(256)) - set(range(65, 91)))
_NOT_SHOUT = bytes(set(range(256)) - set(b"!?"))
_NOT_SIGN = bytes(set(range(256)) - set(b"013457@$*"))


class ToxicityModel(NamedTuple):
    """Lexicon, trees and calibration; without trees every text gets ``base_rate``."""

    words: frozenset[str]
    stems: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def text_features(text: str | None, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for a whole text; an empty text gives zeros."""
    text = text or ""
    found = _WORD.findall(text.lower())
    kinds = set(found)
    hits = words & kinds
    near = {w for w in kinds if any(w[:n] in stems for n in STEM_LETTERS)} if stems else set()
    n_hits = n_stems = aimed = 0
    if hits or near:
        last_you = -NEAR_WORDS - 1
        waiting: list[int] = []                  # toxic words a later "you" may still be near to
        for i, word in enumerate(found):
            if word in hits or word in near:
                n_hits += word in hits
                n_stems += word in near
                if i - last_you <= NEAR_WORDS:
                    aimed += 1
                else:
                    waiting.append(i)
            elif word in SECOND_PERSON:
                last_you = i
                aimed += sum(i - w <= NEAR_WORDS for w in waiting)
                waiting = []
    raw = text.encode("utf-8", "replace")
    disguised = 0
    if raw.translate(None, _NOT_SIGN):
        for word in _DISGUISED.findall(text):
            plain = word.lower().translate(LOOKALIKES)
            disguised += 1
            n_hits += plain in words
    n, size = max(1, len(found)), max(1, len(raw))
    return [float(n_hits), n_hits / n, float(n_stems), n_stems / n, aimed / n,
            len(raw.translate(None, _NOT_CAPITAL)) / size, len(raw.translate(None, _NOT_SHOUT)) / size, disguised / n]


def _with_features(docs: DataFrame, words: frozenset[str], stems: frozenset[str]) -> DataFrame:
    """(doc_id, text, ...) to the same columns without the text, plus the features."""
    columns = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py(), words, stems) for t in batch.column("text")]
            values = np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns] + [pa.array(v) for v in values.T],
                                             columns + FEATURES)

    kept = docs.drop("text")
    return docs.mapInArrow(run, kept.withColumns({f: F.lit(0.0) for f in FEATURES}).schema)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and word beginnings of each text, with the word that follows."""
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            found = _WORD.findall((text or "").lower())
            pairs = set()
            for word, following in zip(found, [*found[1:], ""]):
                pairs.add((word, following))
                pairs.update((word[:n] + "-", following) for n in STEM_LETTERS if len(word) > n)
            if not toxic:                        # for clean texts the use alone counts
                pairs = {(term, "") for term, _ in pairs}
            terms, following = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array(following, pa.string()), pa.array([bool(toxic)] * len(terms))],
                ["term", "following", "toxic"])


def learn_lexicon(texts: DataFrame, size: int = 2000, least_uses: int = 3, least_share: float = 0.004,
                  times_likelier: float = 20.0) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems typical of toxic texts: (words, stems), at most ``size`` together.

    A term needs ``least_uses`` uses, and as many as ``least_share`` of the toxic texts.
    A term's uses in toxic texts count once per following word, so a text copied many times
    doesn't turn its ordinary words into toxic ones.
    """
    toxic_texts, clean_texts = texts.agg(
        F.sum(F.col("toxic").cast("int")), F.sum((~F.col("toxic")).cast("int"))).first()
    ratio = F.expr("(uses + 0.5)") / F.lit((toxic_texts or 0) + 1) / (F.expr("clean + 0.5") / F.lit((clean_texts or 0) + 1))
    terms = (texts.select("toxic", "text").mapInArrow(_terms, "term string, following string, toxic boolean")
             .groupBy("term", "following", "toxic").count()
             .groupBy("term").agg(F.sum(F.col("toxic").cast("int")).alias("uses"),
                                  F.sum(F.when(~F.col("toxic"), F.col("count")).otherwise(0)).alias("clean"))
             .where((F.col("uses") >= max(least_uses, least_share * (toxic_texts or 0))) & (ratio >= times_likelier))
             .orderBy(F.desc("uses"), "term").limit(size).select("term").collect())
    terms = [r.term for r in terms]
    return (frozenset(t for t in terms if t[-1] != "-"), frozenset(t[:-1] for t in terms if t[-1] == "-"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, trees: int = 20,
                   depth: int = 3) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    docs: doc_id, text.  labels: doc_id, toxic (0 or 1; null rows are ignored; a document with both
    labels counts as toxic).  A quarter of the sample is kept from the trees and used for calibration.
    If only one label occurs, there is nothing to learn and every text gets the share of toxic labels
    (0 without labels).
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    rate = sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel(frozenset(), frozenset(), None, None, rate)
    words, stems = learn_lexicon(sample)
    rows = cut_lineage(_with_features(sample, words, stems).repartition(2), "features")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), "features")
    held = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, cacheNodeIds=False).fit(rows.where(~held))
    judged = fitted.transform(rows.where(held)).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    if judged.isEmpty():
        return ToxicityModel(words, stems, fitted, None, rate)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(judged)
    return ToxicityModel(words, stems, fitted, calibration, rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add column ``score``, the probability that the text is toxic (replaced if there).

    Only the text is looked at.  Null and empty texts are scored like a text without any signs.
    All rows and other columns are kept, the text only with ``keep_text``.
    """
    columns = [c for c in docs.columns if c != "score" and (keep_text or c != "text")]
    if model.trees is None:
        return docs.select(*columns, F.lit(float(model.base_rate)).alias("score"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _with_features(docs.select("text", F.struct(*columns).alias("row")), model.words, model.stems)).select("row", "features")
    judged = model.trees.transform(rows)
    if model.calibration is None:
        return judged.select(*[F.col("row")[c].alias(c) for c in columns], vector_to_array("probability")[1].alias("score"))
    judged = model.calibration.transform(judged.select("row", vector_to_array("rawPrediction")[1].alias("margin")))
    return judged.select(*[F.col("row")[c].alias(c) for c in columns], F.col("prediction").alias("score"))
