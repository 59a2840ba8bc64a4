"""Large groups of near copies and a common passage: the same groups as from all pairs, in proportionate work."""

from __future__ import annotations

import random

from retail_marts.llm import ngram_jaccard
from tests.llm.test_text_jobs import grouped, ordered


def near_copies(rng, base, count):
    for _ in range(count):
        words = list(base)
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
        yield " ".join(words)


def test_small_blocks_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 8)
    monkeypatch.setattr(ngram_jaccard, "PAIRWISE", 3)
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(500)}"
    passage = [word() for _ in range(30)]
    texts = [*near_copies(rng, [word() for _ in range(60)], 70), *near_copies(rng, [word() for _ in range(45)], 40)]
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(0, 8)))]) for _ in range(60)]
    rows = list(enumerate(texts))
    found = ngram_jaccard.link(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()
    assert ordered(map(tuple, found)) == ordered(grouped(rows, 4, 85))


def test_blocks_grow_in_proportion_to_a_group(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 16)
    for size in (100, 1000):
        members = spark.range(size).selectExpr("1L AS ngram", "id AS node", "10L AS size")
        assert ngram_jaccard.star_cells(members).count() <= 3 * size
        joined = members.selectExpr("*", "IF(node < 5, node, 7L) AS component")
        assert ngram_jaccard.apart_cells(joined).count() <= 3 * size
        assert ngram_jaccard.apart_cells(members.selectExpr("*", "7L AS component")).count() == 0
