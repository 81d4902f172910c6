"""Byte-level BPE against the tiktoken library, and decoding as an exact round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken

from trafficpulse.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, decode_ids, encode_texts, load_ranks

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
# Texts made up for the test: control characters, emoji, scripts, long runs.
TEXTS = ["", " ", "  \n\n x", "It's we'll THEY'RE 12345 ok!!", "naïve Ñandú größer 日本語のテキスト 🙂🙂 ‍",
         "a" * 3000, "ab" * 999 + "!" * 501, "\x00\x01\x7f ﻿", "<|endoftext|>", "\r\n\t mixed space "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts():
    rnd = random.Random(4)
    common = "etaoinshrdlu ETAOIN'.,  \n0123éüñß中🙂"
    return ["".join(rnd.choice(common) for _ in range(rnd.randrange(400))) for _ in range(400)]


@pytest.mark.parametrize("name", FILES)
def test_equals_the_library(name):
    ranks = load_ranks(path(name))
    own = ByteBPE(ranks)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS + random_texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_columns_and_odd_rows(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS + [None])] + [(None, "null id", "x", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, token_ids int")
    encoded = encode_texts(docs, path(FILES[0]))
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    out = decode_ids(encoded, path(FILES[0])).collect()
    assert len(out) == len(rows)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in out)
    assert decode_ids(encode_texts(docs.limit(0), path(FILES[0])), path(FILES[0])).collect() == []
