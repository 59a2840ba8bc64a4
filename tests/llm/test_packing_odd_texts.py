"""Texts that the tokenizer library can't match in one go are packed like others."""

from __future__ import annotations

from retail_marts.llm import packing


def test_long_white_space_is_packed(spark):
    text = "a" + " " * 1_000_000 + "<|endoftext|>b"
    found = packing.pack_documents(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string"), packing.ranks_path()).collect()
    for doc in (1, 2):
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in found if r.doc_id == doc)
        assert [start for start, _, _ in pieces] == [sum(n for _, n, _ in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) == pieces[0][2]


def test_both_ways_give_the_same_ids(monkeypatch):
    path, text = packing.ranks_path(), "It's  here<|endoftext|>  12 é\n\n" + " " * 50 + "end"
    tokenizer = packing.byte_tokenizer(path)
    expected = tokenizer.encode(text, allowed_special="all")
    monkeypatch.setattr(packing, "LONGEST_BLANK", 20)
    assert packing.token_ids(tokenizer, path, text) == expected
