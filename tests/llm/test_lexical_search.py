"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re

from retail_marts.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, k):
    held = [terms(text) for _, text in docs]
    n_docs, total = sum(map(bool, held)), sum(map(len, held))
    found = []
    for name, text in items:
        scores = []
        for (doc_id, _), own in zip(docs, held):
            m, score = 75 + 25 * len(own) * n_docs // max(1, total), 0
            for term in terms(text):
                if tf := own.count(term):
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in h for h in held) + 1)))
                    score += w * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(name, rank, None if unnamed else doc_id, -score) for rank, (score, unnamed, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def rows(seed=2):
    rng = random.Random(seed)
    alphabet = ["red", "Blue", "green", "É", "é", "x1", "the", "_", "日本", "a-b", "\x85", "[", "rare"]
    docs = [(k, rng.choice(" \n.").join(rng.choices(alphabet, k=rng.randint(1, 40)))) for k in range(150)]
    docs += [(200 + k, docs[3][1]) for k in range(40)] + [(None, docs[3][1]), (500, None), (501, ""), (502, "..."), (3, docs[3][1]), (503, "red " * 3000)]
    items = [(1, "Red blue the the"), (2, docs[3][1]), (3, "absent"), (4, None), (5, "日本 É RARE"), (None, "green a")]
    return docs, items


def test_scores_and_ties(spark):
    docs, items = rows()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS item").repartition(5)
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for k in (3, 20):
        assert sorted(map(tuple, lexical_search.search(frame, wanted, k).collect()), key=repr) == plain(docs, items, k)


def test_small_tiles_and_several_passes_give_the_same(spark, monkeypatch):
    docs, items = rows(4)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    tiles = lexical_search.item_tiles([{0: 7, 5000: 3}, {1: 2}], 6000, 2**53 // (10**6 * 4096 * 4))
    assert sum(part.sum() for _, part in tiles) == 12 and max(part.max() for _, part in tiles) <= 3
    frame, wanted = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(frame, wanted, 5).collect()), key=repr) == plain(docs, items, 5)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == lexical_search.search(docs, some).count() == 0
