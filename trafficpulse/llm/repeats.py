"""Substring deduplication: remove passages that an earlier document already holds.

A passage counts as repeated when it covers a window of ``window`` consecutive words whose word
sequence also starts in a document with a smaller id.  Searching all windows at once would
shuffle a row per word, so the search goes level by level: it starts with short sequences, and
only where a short sequence is repeated is it extended to twice its length (at most to
``window``), until the full length is reached or no candidates survive.  A longer repeat is a
union of its windows, so no further level is needed.

Sequences are compared by two independent hashes of together 96 bits.  In 100 TB of text, the
chance that any two different windows agree in both is below 1%.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.llm.wordhash import (mix, split_words, text_slices, window_hashes,
                                       word_hashes)


def level_lengths(window: int, shortest: int) -> list[int]:
    """Sequence lengths of the levels: doubling from ``shortest``, ending at ``window``."""
    lengths = [min(shortest, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _sequences(texts: pa.Array, size: int, salt: int = 0) -> tuple:
    """Words of the texts, hashes of all sequences of ``size`` words, and which are whole."""
    words = split_words(texts)
    hashes = window_hashes(word_hashes(words, salt), size, salt)
    n = len(hashes)
    whole = words.text[:n] == words.text[size - 1:size - 1 + n]
    return words, hashes, whole


def _among(hashes: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list that belongs to its row."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = np.diff(lists.offsets.to_numpy())
    sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    own = mix(np.arange(len(sizes), dtype=np.uint64))
    known = np.unique(values ^ np.repeat(own, sizes)) if len(values) else values
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    sought = hashes ^ own[rows]
    at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    return known[at] == sought


def _anchors(hashes: np.ndarray, whole: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive sequences of one text, where the smallest hash stands.

    Entry i is for the sequences from i on, or -1 where they don't all lie in one text.  Equal
    stretches of words pick equal anchors, so two copies of a stretch that holds ``span``
    sequences always share one, while only about 2 in ``span`` + 1 sequences are anchors.
    """
    n = max(0, len(hashes) - span + 1)
    best, at, full = hashes[:n].copy(), np.arange(n), whole[:n].copy()
    for i in range(1, span):
        less = np.flatnonzero(hashes[i:i + n] < best)
        best[less] = hashes[less + i]
        at[less] = less + i
        full &= whole[i:i + n]
    return np.where(full, at, -1)


def _candidates(size: int, previous: int, following: int):
    """Task function: documents to one row per document, slice and candidate sequence.

    Candidates are the sequences of ``size`` words whose anchor of the ``previous`` level was
    found repeated; before the last level only anchors for the ``following`` one are kept.
    """

    def emit(ids: np.ndarray, rows: np.ndarray, hashes: np.ndarray, check: np.ndarray) -> pa.RecordBatch:
        doc = ids[rows]
        order = np.lexsort((doc, hashes))
        doc, hashes, check = doc[order], hashes[order], check[order]
        new_hash = np.r_[True, hashes[1:] != hashes[:-1]]
        first = new_hash | np.r_[True, doc[1:] != doc[:-1]]
        doc, hashes, check, new_hash = doc[first], hashes[first], check[first], new_hash[first]
        group = np.cumsum(new_hash) - 1
        later = ~new_hash                       # a smaller document of this slice has it too
        shared = np.bincount(group)[group] > 1
        # Only the smallest document of a slice asks the others; the rest is settled here and
        # travels under a key of its own, so a passage of many documents forms no hot key.
        key = np.where(later, mix(hashes ^ mix(doc.view(np.uint64))), hashes)
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)),
             pa.array(doc), pa.array(np.where(later, hashes, 0).view(np.int64)),
             pa.array(np.where(later, 2, shared.astype(np.int8)).astype(np.int8))],
            ["key", "check", "doc_id", "hash", "known"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if previous:
                batch = batch.filter(batch.column("found").is_valid())
            batch = batch.filter(batch.column("doc_id").is_valid())
            for part in text_slices(batch, "text"):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                words, hashes, picked = _sequences(part.column("text"), size)
                if following:
                    at = _anchors(hashes, picked, following - size + 1)
                    picked = np.zeros(len(hashes), dtype=bool)
                    picked[at[at >= 0]] = True
                check = np.zeros(len(hashes), dtype=np.uint64)
                if previous:
                    _, short, whole = _sequences(part.column("text"), previous)
                    found = _among(short, words.text[:len(short)], part.column("found"))
                    at = _anchors(short, whole, size - previous + 1)
                    picked &= (at >= 0) & found[at]
                    if not following:
                        check = window_hashes(word_hashes(words, 1), size, 1)
                picked = np.flatnonzero(picked)
                if len(picked):
                    yield emit(ids, words.text[picked], hashes[picked], check[picked])

    return run


_ROW = "key bigint, check int, doc_id bigint, hash bigint, known tinyint"


def _found_by_document(rows: DataFrame, last: bool) -> DataFrame:
    """Per document, the sequences that other (``last``: smaller) documents hold too."""
    same = Window.partitionBy("key", "check")
    repeated = F.col("lowest") < F.col("doc_id") if last else F.col("lowest") < F.col("highest")
    settled = F.col("known") == 2 if last else F.col("known") >= 1
    rows = rows.withColumn("lowest", F.min("doc_id").over(same))
    if not last:
        rows = rows.withColumn("highest", F.max("doc_id").over(same))
    return (rows.where(settled | repeated)
            .select("doc_id", F.when(F.col("known") == 2, F.col("hash")).otherwise(F.col("key")).alias("h"))
            .groupBy("doc_id").agg(F.collect_list("h").alias("found")))


def _cut(window: int, columns: list[str]):
    """Task function: drop the words that the found windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, hashes, whole = _sequences(part.column("text"), window)
                covered = np.zeros(len(words.start) + 1, dtype=np.int64)
                hit = np.flatnonzero(_among(hashes, words.text[:len(hashes)], part.column("found")) & whole)
                covered[hit] += 1
                np.subtract.at(covered, hit + window, 1)
                gone = np.cumsum(covered)[:-1] > 0
                total = np.r_[0, np.cumsum(gone)]
                removed = total[words.first[1:]] - total[words.first[:-1]]
                kept = []
                for i, text in enumerate(part.column("text").cast(pa.large_binary()).to_pylist()):
                    own = (text or b"").split()
                    if removed[i]:
                        own = compress(own, ~gone[words.first[i]:words.first[i + 1]])
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(np.diff(words.first)),
                     pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                    [*columns, "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 13, shortest: int = 7, keep_row: bool = False) -> DataFrame:
    """Cut from every text the words that repeat a passage of a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed, kept_text (the kept words joined
    by one space).  A null or empty text has no words.  Rows with a null id are returned whole
    and are no source for others.  Rows that share an id are one document: they never repeat
    each other.  A text shorter than ``window`` words stays whole.  With ``keep_row`` the input row
    comes along as the struct column ``row``.
    """
    row = [F.struct(*docs.columns).alias("row")] if keep_row else []
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *row)
    lengths = level_lengths(window, shortest)
    found = None
    for previous, size, following in zip([0, *lengths], lengths, [*lengths[1:], 0]):
        # Left joins keep the shuffle of the texts the same at every level, so it runs once.
        source = docs if found is None else docs.join(found.hint("shuffle_hash"), "doc_id", "left")
        rows = source.mapInArrow(_candidates(size, previous, following), _ROW)
        found = _found_by_document(rows, last=not following)
    kept = docs.drop("text").withColumns({"n_words": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint"),
                                          "kept_text": F.lit("")})
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _cut(window, docs.drop("text").columns), kept.schema)


def cut_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents without their repeated passages, in the same columns.

    Texts without repeats stay as they are, white space included; n_chars, if there, is brought
    up to date.  A document of which nothing is left is dropped.
    """
    cut = remove_repeats(docs, window=window, keep_row=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return cut.select(*[(new[c] if c in new else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
