"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns a DataFrame,
which is written as Parquet and read again as the next step's documents.

A null text is an empty one, and repeated rows are judged like any others.  All but the last step
return the columns they get with their values, whatever these are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.llm import jobs
from trafficpulse.llm.byte_bpe import encode_texts
from trafficpulse.llm.mixing import plan_mixture, with_copies
from trafficpulse.llm.repeats import cut_repeats
from trafficpulse.llm.simhash import drop_near_duplicates
from trafficpulse.llm.storage import cut_lineage
from trafficpulse.llm.toxicity import learn_toxicity, score_toxicity
from trafficpulse.session import ship_package
from trafficpulse.sources.tables import table_path


_ASIDE = "input column "


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename columns that a step would write over."""
    return docs.withColumnsRenamed({n: _ASIDE + n for n in names})


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_set_aside`` got, under their own names."""
    return docs.select(*[F.col(f"`{_ASIDE}{c}`").alias(c) if _ASIDE + c in docs.columns else f"`{c}`" for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the labels takes for toxic."""
    ship_package(spark)
    model = learn_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = score_toxicity(_set_aside(docs, "score"), model)
    return _put_back(scored.where(F.col("score") < jobs.TOXIC_FROM), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id."""
    ship_package(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has already."""
    ship_package(spark)
    return cut_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that languages meet their target weights; none is left out.

    Within a language, the sources and forms of text keep their natural proportions.  A document
    to be read in several epochs has a row for each.
    """
    forms = _set_aside(docs, "domain", "copies", "epoch").withColumn("domain", jobs.text_form(F.length("text")))
    levels = ["lang", "domain", "source"]
    leaves, _ = plan_mixture(forms, levels, jobs.LANG_WEIGHTS, keep_all=True)
    copies = with_copies(forms, leaves, levels, name="copies")
    return _put_back(copies.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the byte-level BPE token ids of every document and their number."""
    ship_package(spark)
    return encode_texts(docs, jobs.ranks_path()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
