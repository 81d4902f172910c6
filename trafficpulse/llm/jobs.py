"""The operators applied to stored tables: each job takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.llm.byte_bpe import decode_ids, encode_texts
from trafficpulse.llm.html_text import extract_main_text
from trafficpulse.llm.language_crf import identify_languages, learn_languages
from trafficpulse.llm.mixing import mix_sources
from trafficpulse.llm.nearest_vectors import nearest_vectors
from trafficpulse.llm.repeats import remove_repeats
from trafficpulse.llm.simhash import near_duplicate_groups
from trafficpulse.llm.toxicity import learn_toxicity, score_toxicity
from trafficpulse.llm.vector_duplicates import near_duplicate_vectors
from trafficpulse.llm.warc_store import read_archive, write_archive
from trafficpulse.llm.word_table import decode_words, encode_words
from trafficpulse.session import scratch_path, ship_package
from trafficpulse.sources.tables import table_path

TOXIC_FROM = 0.3
MIX_LEVELS = ["domain", "lang", "source"]
LANG_WEIGHTS = {"lang": {"en": 5, "de": 2, "fr": 2, "es": 2}}
MIX_WEIGHTS = {"domain": {"note": 1, "article": 6, "book": 3}, **LANG_WEIGHTS}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def text_form(n_chars: Column) -> Column:
    """The domain of a text by its form: note, article or book, by its length in characters."""
    return F.when(n_chars >= 20_000, "book").when(n_chars >= 1_000, "article").otherwise("note")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id falls into one part."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labels not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(~_held_out(4, 2)))
    return score_toxicity(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract_main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from the languages not held out."""
    docs = _table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~_held_out(5, 0)))
    return identify_languages(docs, model).select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and digest both."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_path()).drop("text")
    return decode_ids(encoded, ranks_path()).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_table_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document through a table of distinct words, decode the ids, and digest both."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_words(encode_words(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document for a corpus of the same size with the target weights."""
    docs = _table(spark, data_dir, "documents").withColumn("domain", text_form(F.length("text")))
    return mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat a passage of an earlier one, and a digest of the rest."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the records back."""
    path = scratch_path(spark, "archive")
    write_archive(_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label: links per vector, its group, and what to keep."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, by inner product."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), "id % 20 = 0", k=20)
