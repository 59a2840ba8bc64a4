"""Each stage on rows with odd ones among them, whose columns have the stages' own names; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

CLASHING = "doc_id long, text string, lang string, row_key string, words int, kept string, ratio long, score int, fit int"


def documents(spark, rows):
    """Rows of (doc_id, text, lang) with further columns."""
    return spark.createDataFrame([(*row, "key", 7, "kept", 8, 9, 10) for row in rows], CLASHING)


def kept(frame):
    found = frame.collect()
    assert all(tuple(r)[3:] == ("key", 7, "kept", 8, 9, 10) for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=repr)


def prose(rng, words, n=150):
    return " ".join(rng.choices(words, k=n))


ENGLISH = "the cat sat on mat and looked at dog that was with it when they came back from their house in town".split()
GERMAN = "der hund und die katze sind nicht mit dem kind auf wiese gewesen als sie nach hause gingen durch stadt".split()


def test_one_document_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{word}{k}" for k in range(40)) for word in ("a", "b", "c"))
    rows = [(1, one), (1, two), (2, one), (2, one), (3, two + " end"), (None, three), (None, three), (None, one), (4, None)]
    found = kept(corpus_pipeline.without_near_duplicates(spark, documents(spark, [(*r, None) for r in rows]), ""))
    assert found == sorted([(1, one), (1, two), (None, three), (4, None)], key=repr)


def test_unknown_languages_go(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, GERMAN if k % 2 else ENGLISH), "de" if k % 2 else "en") for k in range(40)]
    polish = "wczoraj wieczorem poszliśmy do małej restauracji nad morzem i zjedliśmy bardzo dobrą kolację"
    found = kept(corpus_pipeline.known_languages(spark, documents(spark, [*rows, (50, polish, None), (51, "123 !", None), (52, None, "en")]), ""))
    assert found == sorted(((k, text) for k, text, _ in rows), key=repr)


def test_short_repeated_and_unlike_documents_go(spark, tmp_path):
    rng = random.Random(2)
    words = [f"{w}{c}" for w in ENGLISH for c in "abcdefgh"]
    good = [(k, prose(rng, words), None) for k in range(30)]
    bad = [(90, "too short", None), (91, "again and again " * 60, None), (92, None, None), (93, " ".join(f"{w}***" for w in good[0][1].split()), None)]
    spark.createDataFrame([(k, 1, 0) for k in range(15)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(corpus_pipeline.good_quality(spark, documents(spark, good + bad), str(tmp_path))) == sorted(((k, text) for k, text, _ in good), key=repr)


def test_the_run_packs_what_all_stages_keep(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{w}{c}" for w in ENGLISH for c in "abcdefgh"]
    rows = [(k, prose(rng, words), "en") for k in range(20)]
    documents(spark, [*rows, (40, rows[3][1] + " end", "en"), (41, "short", "en")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(20))
    tokens = {}
    for r in found:
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
    assert all(tokens[r.doc_id] == r.doc_tokens for r in found)
