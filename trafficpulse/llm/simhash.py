"""SimHash near-duplicate detection with BK-trees over shards of the fingerprints.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked, and
linked texts form a group.  Equal fingerprints are merged first, so a text copied a million
times is searched once.  The distinct fingerprints are dealt into shards: with the 64 bits cut
into blocks, two fingerprints within the radius agree on all but ``radius`` blocks, and every
choice of agreeing blocks is a shard key.  A BK-tree answers the search inside each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.bktree import linked_pairs
from trafficpulse.llm.components import connected_components
from trafficpulse.llm.storage import cut_lineage

SHARD_FINGERPRINTS = 8192
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles: each bit is the majority among the shingles' XXH64.

    A-Z are lower-cased, words are runs without ASCII white space, repeated shingles count
    each time, and a tie gives 0.  A text of fewer words is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, n, _SHINGLES_AT_ONCE):
        part = words[lo:min(n, lo + _SHINGLES_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([digest(b" ".join(s), seed) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            out = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))],
                                             ["doc_id", "fp"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, fp bigint"))


def agreeing_bits(bits: list[int], blocks: int, radius: int) -> list[int]:
    """Masks of which two values within ``radius`` bits agree on at least one.

    ``bits`` are cut into ``blocks`` runs; each mask holds all but ``radius`` of them.
    """
    runs = np.array_split(np.array(bits), blocks)
    masks = [sum(1 << int(b) for run in chosen for b in run) for chosen in combinations(runs, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shard_keys(masks: list[int], value: Column) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("band"), value.bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
                     for i, m in enumerate(masks)))


def _sharded(prints: DataFrame, radius: int) -> DataFrame:
    """Lists of distinct fingerprints that may be linked, none longer than the shard limit.

    A shard whose fingerprints exceed the limit is dealt again by the bits its key leaves open,
    in the same way, until few enough bits are open: no list can pass 2 to that number.
    """
    blocks = radius + 3
    masks = agreeing_bits(list(range(64)), blocks, radius)
    keyed = prints.select("fp", F.explode(_shard_keys(masks, F.col("fp"))).alias("k")).select("fp", "k.*")
    sizes = keyed.groupBy("band", "bits").count().where("count > 1")
    finer = F.array(F.struct(F.lit(-1).alias("band"), F.col("bits")))
    for i, mask in enumerate(masks):
        open_bits = [b for b in range(64) if not (mask >> b) & 1]
        again = [m | mask for m in agreeing_bits(open_bits, min(len(open_bits), 2 * radius), radius)]
        finer = F.when((F.col("count") > SHARD_FINGERPRINTS) & (F.col("band") == i),
                       _shard_keys(again, F.col("fp"))).otherwise(finer)
    return (keyed.join(sizes, ["band", "bits"])
            .select("fp", "band", F.explode(finer).alias("k"))
            .groupBy("band", F.col("k.band").alias("sub"), "k.bits").agg(F.collect_list("fp").alias("fps"))
            .where(F.size("fps") > 1).select("fps"))


def _links(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [p for fps in frame["fps"]
                     for p in linked_pairs(sorted(fps.astype(np.int64).view(np.uint64).tolist()), radius)]
            yield pd.DataFrame(np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns one row per input row: doc_id, fp (signed 64-bit fingerprint), component_id (the
    smallest doc_id of the group; a document without partners is its own).  Null and empty texts
    have fingerprint 0 and are linked like any other.  A row with a null id gets the component of
    its fingerprint, null if no other row has an id there.  Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    merged = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    links = _sharded(merged.select("fp"), max_bits).mapInPandas(_links(max_bits), "a bigint, b bigint")
    roots = connected_components(links).select(F.col("node").alias("fp"), "root")
    grouped = merged.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return (prints.join(grouped.join(lowest, "root").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest doc_id.

    All columns are kept.  Rows without an id can't be told apart and stay; rows that share an
    id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
