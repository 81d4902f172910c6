"""The table of distinct words against the tokenizers library, which encodes each whole text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from trafficpulse.llm import word_table

# Texts made up for the test: contractions, scripts, odd blanks, special tokens, long runs.
TEXTS = ["", " ", "  \n\n x", "It's we'll THEY'RE 12345 ok!!", "naïve Ñandú größer 日本語 の テキスト 🙂🙂 🙂 ‍", "a" * 3000,
         "\x00\x01\x1c \x1f \x7f ﻿   x  y\u0085 z　 a", "<|endoftext|>", "a<|endoftext|>b <|endoftext|> <|endo", "'<|endoftext|>s'",
         "\r\n\t mixed space ", "x'5 '' 's!'s 'til don't 5's é. ×. é's", "word " * 50_000, "² ½x Ⅷ9 a² é f"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts():
    rnd = random.Random(4)
    common = "etaoinshrdlu ETAOIN'.,  \n0123éüñß中🙂  ×"
    return ["".join(rnd.choice(common) for _ in range(rnd.randrange(300))) for _ in range(300)]


@pytest.mark.parametrize("block_bytes", [32 << 20, 500])
def test_equals_the_library(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", block_bytes)
    texts = TEXTS + random_texts() + TEXTS + [None]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)] + [(None, "null id", "x", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, token_ids int, word string").repartition(3)
    encoded = word_table.encode_words(docs, path())
    assert encoded.columns == ["doc_id", "decoded", "word", "token_ids"]
    out = word_table.decode_words(encoded, path()).collect()
    library = Tokenizer.from_file(path())
    assert len(out) == len(rows)
    for row in out:
        text = "null id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text == library.decode(row.token_ids, skip_special_tokens=False)


def test_words_are_cut_at_pieces_only():
    """Every character between letters, marks and blanks: the words encode as the text does."""
    import pyarrow as pa
    library = Tokenizer.from_file(path())
    letters = [chr(c) for c in range(0x3100) if chr(c).isprintable() or chr(c).isspace()]
    texts = [f"a{c} {c}b.{c}{c}. {c}'s {c} 1{c}" for c in letters]
    words, before = word_table.cut_words(pa.array(texts), [])
    words = words.to_pylist()
    assert "".join(words) == "".join(texts)
    ids = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    for i, whole in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert sum(ids[before[i]:before[i + 1]], []) == whole.ids


def test_no_rows_and_ids_of_no_text(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert word_table.decode_words(word_table.encode_words(docs, path()), path()).collect() == []
    half = Tokenizer.from_file(path()).encode("🙂").ids[:1]         # the first bytes of a character
    ids = spark.createDataFrame([(half,), (None,)], "token_ids array<int>")
    assert [r.decoded for r in word_table.decode_words(ids, path()).collect()] == ["�", ""]
