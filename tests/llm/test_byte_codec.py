"""Byte-level ids against the library that the vocabulary was made for."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retail_marts.llm import byte_codec
from retail_marts.llm.packing import byte_tokenizer, ranks_path


@pytest.fixture(scope="module")
def library():
    return byte_tokenizer(ranks_path())


def test_random_texts_equal_the_library(library):
    rng, codec = random.Random(3), byte_codec.codec(ranks_path())
    parts = ["a", "b", " ", "  ", "the", "ing", "'s", "é", "\n", "日", "😀", "1", "!", "aa", "\x00", "\u0085", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_long_words_and_white_space_take_linear_time(library):
    codec = byte_codec.codec(ranks_path())
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    assert np.frombuffer(codec.encode(word), "<u4").tolist() == library.encode_ordinary(word)
    text = " " * 1_500_000 + "x"  # longer white space than the library can match
    assert codec.decode(codec.encode(text)) == text.encode()


def test_texts_in_parts_equal_whole_ones(library, monkeypatch):
    monkeypatch.setattr(byte_codec, "PART", 10)
    text = "one two  three\n four 'll it's 12 34 !? " * 5
    assert np.frombuffer(byte_codec.ByteCodec(ranks_path()).encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_every_row_is_encoded(spark, library):
    rows = [(1, "A text."), (1, "A text."), (None, "x"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids")
    found = byte_codec.decode(byte_codec.encode(docs, ranks_path()), ranks_path()).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found), key=repr) == sorted(expected, key=repr)
    assert byte_codec.encode(docs.limit(0), ranks_path()).count() == 0
