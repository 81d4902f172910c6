"""Byte-level BPE encoding and decoding from a table of ranks.

A piece of text is tokenised without replaying its merges.  An Aho-Corasick automaton over the
vocabulary (bytes mapped to Latin-1 characters) gives the longest match at a position, and
the encoder walks forward with longest matches, falling back to shorter ones.  Two tokens may
stand side by side exactly when merging their joint bytes gives these two tokens again; a
sequence in which all neighbours may is the one that the merges produce.  These answers are
memoised, and positions found to lead nowhere are never tried again, so the work is linear in
the length of a piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO_ENTRIES = 200_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBPE:
    """Encoder and decoder for one vocabulary; the rank of a token is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.longest = max(map(len, ranks))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            automaton.add_word(token.decode("latin-1"))
        self.longest_prefix = automaton.longest_prefix
        self.fits: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a short byte string by repeatedly merging its lowest-ranked pair."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as neighbours (left -1: right alone)."""
        tokens = [right] if left < 0 else [left, right]
        fit = self.merged(b"".join(self.bytes_of[t] for t in tokens)) == tokens
        if len(self.fits) >= _MEMO_ENTRIES:
            self.fits.clear()
        self.fits[left, right] = fit
        return fit

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        ranks, fits, bytes_of = self.ranks, self.fits, self.bytes_of
        if data in ranks:
            return [ranks[data]]
        letters, reach, match = data.decode("latin-1"), self.longest, self.longest_prefix
        dead = set()                             # positions from which no tokenisation goes on
        tokens: list[int] = []
        at, size, left, end = 0, match(letters[:reach]), -1, len(data)
        while at < end:
            while size:
                token = ranks.get(data[at:at + size])
                if token is not None and at + size not in dead:
                    fit = fits.get((left, token))
                    if self._fit(left, token) if fit is None else fit:
                        break
                size -= 1
            if size:
                tokens.append(token)
                at, left = at + size, token
                size = match(letters[at:at + reach])
            else:                                # step back and try the next shorter match
                dead.add(at)
                size = len(bytes_of[tokens.pop()])
                at, left = at - size, tokens[-1] if tokens else -1
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids of a text as consecutive little-endian unsigned 32-bit integers."""
        memo, out = self.encoded, []
        for piece in self.pieces(text):
            ids = memo.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), dtype="<u4").tobytes()
                if len(memo) >= _MEMO_ENTRIES:
                    memo.clear()
                if len(piece) <= 64:
                    memo[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_LOADED: dict[str, ByteBPE] = {}


def _codec(name: str) -> ByteBPE:
    """The vocabulary sent to this worker, loaded once per worker process."""
    path = SparkFiles.get(name)
    if path not in _LOADED:
        _LOADED[path] = ByteBPE(load_ranks(path))
    return _LOADED[path]


def _ship(spark: SparkSession, ranks_path: str) -> str:
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add column ``token_ids`` (binary: little-endian unsigned 32-bit ids) to the documents.

    ``ranks_path`` is a file of token ranks, sent to the executors once.  No special tokens are
    used.  A null or empty text has no ids (empty binary).  All rows and columns are kept; a
    column already called token_ids is replaced.
    """
    name, columns = _ship(docs.sparkSession, ranks_path), [c for c in docs.columns if c != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                ids = [codec.encode(t.as_py() or "") for t in part.column(text_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*columns, "token_ids"])

    kept = docs.select(columns)
    return kept.mapInArrow(run, kept.withColumn("token_ids", F.lit(b"")).schema)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add column ``decoded`` (binary, the UTF-8 bytes of the text) to rows with token ids.

    Null ids decode to an empty binary.  All rows and columns are kept; a column already called
    decoded is replaced.
    """
    name, columns = _ship(encoded.sparkSession, ranks_path), [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [codec.decode(i.as_py() or b"") for i in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*columns, "decoded"])

    kept = encoded.select(columns)
    return kept.mapInArrow(run, kept.withColumn("decoded", F.lit(b"")).schema)
