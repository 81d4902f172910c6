"""Vectorised word boundaries and word-sequence hashes over whole Arrow text columns.

Words are runs of bytes other than ASCII white space (space and the control characters 9 to
13).  Everything works on the UTF-8 buffer of a batch at once, so there is no Python work per
word.  Hashes are 64-bit; two independent ones (different ``salt``) make a 128-bit identity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """Words of a batch of texts: byte spans in ``data`` and the text each word belongs to."""

    data: np.ndarray      # uint8, the batch's UTF-8 bytes
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # one past its last byte
    text: np.ndarray      # row index of the word's text, ascending
    first: np.ndarray     # per row, index of its first word; one extra entry at the end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def split_words(texts: pa.Array) -> Words:
    """Word spans of every text of an Arrow string column; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    raw = raw[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~BLANK[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]          # a word never runs on into the next text
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(n), np.diff(first))
    return Words(raw, start, end, text, first)


def word_hashes(words: Words, salt: int = 0) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    base = _ODD[salt]
    out = np.zeros(len(words.start), dtype=np.uint64)
    length = words.end - words.start
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    longest = int(length.max()) if len(length) else 0
    alive = np.arange(len(length))
    for i in range(min(longest, 24)):      # one byte position of all words at a time
        alive = alive[length[alive] > i]
        out[alive] = out[alive] * np.uint64(base) + table[words.data[words.start[alive] + i]]
    for w in alive[length[alive] > 24]:    # rare very long words: the rest in one go
        tail = table[words.data[words.start[w] + 24:words.end[w]]]
        powers = _powers(base, len(tail) + 1)
        out[w:w + 1] = out[w:w + 1] * powers[-1:] + (tail * powers[:-1][::-1]).sum(dtype=np.uint64)
    return mix(out + length.astype(np.uint64))


def window_hashes(word_hash: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from each word on; entry i covers words i to i+size-1.

    The last ``size - 1`` words of a batch have no full window and no entry; the caller drops
    windows that run past the end of a text.
    """
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_ODD[salt]) + word_hash[i:i + n]
    return mix(out)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each, to bound memory.

    A text is never cut; one longer than ``max_bytes`` forms a slice of its own.
    """
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(length) // max_bytes
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
