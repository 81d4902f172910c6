"""Byte-level BPE by a table of distinct words: each is encoded once, however often it occurs.

Texts are cut into words, which are numbered within blocks of documents.  Equal words of all blocks
meet in sorted order; the first is encoded, and its ids go back to every block that has the word.
There they are joined to the text by the words' places.  Decoding looks every id up in the table
of pieces.

Words are cut only where the tokenizer surely starts a new piece of text, so that a word has the
same ids wherever it stands.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.wordhash import text_slices
from trafficpulse.session import scratch_path

BLOCK_BYTES = 32 << 20
_WORD_BITS, _BLOCK_BITS = 28, 12       # of a word's number in its block, and a block's in its task
_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE, _BLANK = range(6)
# A new piece starts between these two kinds of characters, whatever stands around them.  A quote
# may belong to the letters after it, as in 's, and blanks to what follows them.
_STARTS = [(_LETTER, _DIGIT), (_LETTER, _MARK), (_LETTER, _QUOTE), (_LETTER, _BLANK),
           (_DIGIT, _LETTER), (_DIGIT, _MARK), (_DIGIT, _QUOTE), (_DIGIT, _BLANK),
           (_MARK, _LETTER), (_MARK, _DIGIT), (_MARK, _BLANK), (_QUOTE, _DIGIT), (_QUOTE, _BLANK)]


def _kind(byte: int) -> int:
    if byte in b" \t\n\v\f\r":
        return _BLANK
    if not 33 <= byte <= 126:
        return _OTHER
    letter = chr(byte)
    return _QUOTE if letter == "'" else _LETTER if letter.isalpha() else _DIGIT if letter.isdigit() else _MARK


_KIND = np.array([_kind(b) for b in range(256)], dtype=np.uint8)
_NEW = np.zeros(64, dtype=bool)
_NEW[[8 * a + b for a, b in _STARTS]] = True


def cut_words(texts: pa.Array, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many there are before each text (and in all).

    The words of a text joined give the text.  The strings ``whole`` are never cut.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, end = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[first:end] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - first
    start = np.zeros(len(raw) + 1, dtype=bool)
    kind = _KIND[raw]
    start[1:-1] = _NEW[8 * kind[:-1] + kind[1:]]
    # Blanks after letters outside ASCII; blanks that aren't ASCII begin with other bytes than these.
    at = np.flatnonzero((kind[3:] == _BLANK) & (raw[2:-1] >= 0x80)) + 3
    lead = np.where(raw[at - 2] >= 0xC0, raw[at - 2], raw[at - 3])
    start[at[((lead >= 0xC3) & (lead <= 0xDF)) | (lead >= 0xE4)]] = True
    held = raw.tobytes() if whole else b""
    for text in whole:
        at = held.find(text)
        while at >= 0:
            start[at + 1:at + len(text)] = False
            at = held.find(text, at + len(text))
    start[offsets] = True
    start[-1] = False
    starts = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)])
    return words, np.searchsorted(starts, offsets)


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, lowest bytes first; small ones take little room."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[pa.RecordBatch]]:
    """Rows with about BLOCK_BYTES of text, in smaller slices; a text is never cut."""
    held, size = [], 0
    for batch in batches:
        for piece in text_slices(batch, column):
            held.append(piece)
            size += pc.sum(pc.binary_length(piece.column(column))).as_py() or 0
            if size >= BLOCK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _number_words(text_col: str, kept: list[str], whole: list[bytes]):
    """Task function: documents without their text, and with it each block's distinct words, the
    most frequent first, dealt over its rows; a slice's first row has the numbers of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(_blocks(batches, text_col)):
            coded, before = [], []
            for piece in block:
                words, first = cut_words(pc.fill_null(piece.column(text_col), ""), whole)
                coded.append(words.dictionary_encode())
                before.append(first)
            coded = pa.chunked_array(coded).unify_dictionaries().chunks
            distinct = coded[0].dictionary
            order = np.argsort(-sum(np.bincount(c.indices, minlength=len(distinct)) for c in coded), kind="stable")
            rank = np.empty(len(order), dtype="<u4")
            rank[order] = np.arange(len(order))
            distinct = distinct.take(pa.array(order)).cast(pa.string())
            all_rows, place = sum(p.num_rows for p in block), 0
            for piece, words, first in zip(block, coded, before):
                rows = piece.num_rows
                ends = np.arange(place, place + rows + 1) * len(distinct) // all_rows
                own = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), distinct.slice(ends[0], ends[-1] - ends[0]))
                out = {c: piece.column(c) for c in kept}
                out |= {"_block": pa.array([TaskContext.get().partitionId() << _BLOCK_BITS | number] * rows, pa.int64()),
                        "_place": pa.array(np.arange(place, place + rows), pa.int64()),
                        "_n_words": pa.array(np.diff(first), pa.int64()),
                        "_numbers": pa.array([pack(rank[words.indices.to_numpy()])] + [None] * (rows - 1), pa.binary()),
                        "_first": pa.array(ends[:-1], pa.int32()), "_words": own}
                yield pa.RecordBatch.from_pydict(out)
                place += rows
            del coded, distinct, words, own, out
            pa.default_memory_pool().release_unused()

    return run


_LOADED: dict = {}


def _tokenizer(name: str):
    """The tokenizer sent to this worker, loaded once per worker process."""
    path = SparkFiles.get(name)
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"           # Spark runs a task on each core
        from tokenizers import Tokenizer
        _LOADED[path] = Tokenizer.from_file(path)
    return _LOADED[path]


def _encode_sorted(name: str):
    """Task function over words in sorted order: encode each once, for all blocks that have it.

    What goes to the same block is packed into a row: the numbers of its words, how many ids each
    has, and the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_ids = None, []
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            words = coded.dictionary.to_pylist()
            new = words[1:] if words and words[0] == last else words
            ids = [e.ids for e in _tokenizer(name).encode_batch(new, add_special_tokens=False)]
            if len(new) < len(words):
                ids = [last_ids, *ids]
            if not words:
                continue
            last, last_ids = words[-1], ids[-1]
            word, at = coded.indices.to_numpy(), batch.column("at").to_numpy()
            block, number = at >> _WORD_BITS, at & (1 << _WORD_BITS) - 1
            order = np.argsort(block, kind="stable")
            out = []
            for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                own = [ids[w] for w in word[rows]]
                numbers = np.concatenate([number[rows], list(map(len, own)), *own])
                out.append((int(block[rows[0]]), len(rows), len(numbers), pack(numbers)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["_block", "n_words", "n_numbers", "packed"])

    return run


def _ids_by_number(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of each of a block's words begin (and the last end), and all ids in a row."""
    number, size, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
    for count, total, packed in zip(*(words.column(c).to_pylist() for c in ("n_words", "n_numbers", "packed"))):
        numbers = unpack(packed, total)
        number.append(numbers[:count])
        size.append(numbers[count:2 * count])
        ids.append(numbers[2 * count:])
    number, size, flat = np.concatenate(number).astype(np.int64), np.concatenate(size).astype(np.int64), np.concatenate(ids)
    ends = np.zeros(len(number) + 1, dtype=np.int64)
    ends[number + 1] = size
    ends = np.cumsum(ends)
    sorted_ids = np.empty_like(flat)
    sorted_ids[_runs(ends[number], size)] = flat
    return ends, sorted_ids


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, ``size`` of them."""
    skip = np.repeat(start - (np.cumsum(size) - size), size)
    return skip + np.arange(len(skip))


def _join_ids(kept: list[str]):
    """Group function: the ids of a block's documents, from those of its distinct words."""

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        docs = docs.sort_by("_place").combine_chunks()
        slices = np.flatnonzero(docs.column("_numbers").is_valid().to_numpy())
        counts, out = docs.column("_n_words").to_numpy(), []
        ends, ids = _ids_by_number(words)
        size = np.diff(ends)
        for lo, hi in zip(slices, [*slices[1:], len(docs)]):
            so_far = np.r_[0, np.cumsum(counts[lo:hi])]
            numbers = unpack(docs.column("_numbers")[int(lo)].as_py(), int(so_far[-1]))
            own = size[numbers]
            tokens = ids[_runs(ends[numbers], own)].view("<i4")
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(own)][so_far], pa.int32()), pa.array(tokens))
            rows = docs.slice(lo, hi - lo).select(kept).to_batches()
            out.append(pa.RecordBatch.from_arrays([*(rows[0].columns if kept else []), lists], [*kept, "token_ids"]))
        return pa.Table.from_batches(out)

    return run


def _settings(path: str) -> tuple[dict[str, int], list[str]]:
    """Vocabulary and added tokens of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    steps = found["pre_tokenizer"] or {}
    added = found["added_tokens"]
    if (steps.get("type"), steps.get("use_regex"), steps.get("add_prefix_space"), found["normalizer"]) != ("ByteLevel", True, False, None):
        raise ValueError(f"{path} is no byte-level tokenizer that splits texts as they are")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    return found["model"]["vocab"] | {t["content"]: t["id"] for t in added}, [t["content"] for t in added]


def encode_words(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text of the documents by ``token_ids``, the ids of a byte-level tokenizer.

    ``tokenizer_path`` is a file of the tokenizers library, sent to the executors once.  The ids are
    those that it gives for the whole text, without tokens around it; strings of its added tokens
    in a text are these tokens.  A null or empty text has no ids.  All rows and other columns are
    kept; a column already called token_ids is replaced.

    Blocks are written with their documents in buckets, so that only words and ids are shuffled.
    """
    spark = docs.sparkSession
    _, added = _settings(tokenizer_path)
    spark.sparkContext.addFile(tokenizer_path)
    kept = [c for c in docs.columns if c not in (text_col, "token_ids")]
    docs = docs.select(*kept, F.col(text_col).cast("string").alias(text_col))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema]
                       + ["_block bigint, _place bigint, _n_words bigint, _numbers binary, _first int, _words array<string>"])
    numbered = _in_buckets(docs.mapInArrow(_number_words(text_col, kept, [t.encode() for t in added]), schema), "_block")
    words = (numbered.select("_block", "_first", F.posexplode("_words").alias("number", "word"))
             .select((F.shiftleft("_block", _WORD_BITS) + F.col("_first") + F.col("number")).alias("at"), "word")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(_encode_sorted(os.path.basename(tokenizer_path)), "_block bigint, n_words int, n_numbers int, packed binary"))
    result = docs.select(kept).withColumn("token_ids", F.array().cast("array<int>")).schema
    return (numbered.drop("_first", "_words").groupBy("_block").cogroup(words.groupBy("_block"))
            .applyInArrow(_join_ids(kept), result))


def _in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Write rows in buckets by ``key``, so that a later join by it leaves them where they are."""
    spark = rows.sparkSession
    name = f"numbered_{uuid.uuid4().hex}"
    (rows.write.format("parquet").option("compression", "zstd").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", scratch_path(spark, "numbered-words")).saveAsTable(name))
    table = spark.table(name)
    table.schema
    spark.sql(f"DROP TABLE {name}")                  # the name only; its files stay
    return table


def piece_table(tokenizer_path: str) -> pa.Array:
    """The bytes that each id of a byte-level tokenizer stands for, in order of the ids."""
    vocabulary, added = _settings(tokenizer_path)
    # Bytes that print are written as themselves, and the others as letters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = dict.fromkeys(range(max(vocabulary.values()) + 1))
    pieces |= {i: t.encode() if t in added else bytes(byte_of[c] for c in t) for t, i in vocabulary.items()}
    return pa.array(pieces.values(), pa.large_binary())


def _join_pieces(pieces: pa.Array, ids_col: str, kept: list[str]):
    """Task function: join every id to its piece, and the pieces of each row to a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            so_far = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids_col)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(so_far >> 19)) + 1             # half a million ids at a time
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows = batch.slice(lo, hi - lo)
                ids = rows.column(ids_col).fill_null([])
                flat = ids.flatten()
                known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces)))
                found = pc.fill_null(pieces.take(pc.if_else(known, flat, None)), b"")
                _, ends, data = found.buffers()
                ends = np.frombuffer(ends, dtype=np.int64)[:len(found) + 1] if len(found) else np.zeros(1, np.int64)
                place = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())]
                texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[place]), data])
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], texts.cast(pa.binary())], [*kept, "decoded"])

    return run


def decode_words(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add column ``decoded``, the text that the ids stand for; null ids give an empty text.

    The ids are joined to the table of pieces, which no data makes longer, so that every task holds
    it.  Unknown ids stand for nothing.  All rows and columns are kept; a column already called
    decoded is replaced.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    rows = encoded.select(kept)
    texts = rows.mapInArrow(_join_pieces(piece_table(tokenizer_path), ids_col, kept), rows.withColumn("decoded", F.lit(b"")).schema)
    return texts.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))
