"""Document quality: counting rules, then a likelihood ratio between trusted and raw text.

Words and the character trigrams that end them are hashed into buckets. Their counts over trusted
documents and over the whole corpus give two multinomials; a document's score
is the mean log-ratio of the two over its own n-grams. Documents that
fail the counting rules or score below the threshold are not kept. All of it is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the n-grams.
BUCKETS = 4096
#: About as many trusted documents are learned from at most; their ids are broadcast.
TRUSTED_DOCUMENTS = 50_000
#: The least mean log-ratio of a document that is kept.
LEAST_RATIO = -0.7
#: The fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def word_array(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)), " "), "")


def buckets(words: Column) -> Column:
    """The buckets of all words, then those of their last three characters."""
    whole = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)))
    ends = F.transform(words, lambda w: F.pmod(F.xxhash64(F.lit("end"), F.substring(w, -3, 3)), F.lit(BUCKETS)))
    return F.concat(whole, ends)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts of the rules to every row of (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(without(x, BLANKS)) > 0)
    rows = docs.select("*", word_array(F.col("text")).alias("words"), lines.alias("lines"))
    windows = F.transform(F.slice("words", WINDOW, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))), lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w))
    rows = rows.withColumn("windows", windows)
    in_order = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("in_order", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order))
    again = F.filter("in_order", lambda x, k: (F.get("in_order", k - 1)["h"] == x["h"]) | F.coalesce(F.get("in_order", k + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("again", F.array_sort(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        "again",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )
    return rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(without(text, BLANKS)).cast("long"),
            "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("lines", "windows", "in_order", "again")


def log_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_DOCUMENTS) -> list[float]:
    """Log-ratio of each bucket's probability in trusted documents to that in all of ``docs``.

    ``trusted`` has the doc_ids of trusted documents. Of more than ``most``, a
    share chosen by a hash of the id is used. Without any, all ratios are 0.
    """
    ids = trusted.select("doc_id").dropna().distinct()
    share = min(1.0, most / max(1, ids.count()))
    used = ids.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share).withColumn("trusted", F.lit(1))
    rows = docs.select("doc_id", word_array(F.col("text")).alias("words")).join(F.broadcast(used), "doc_id", "left")
    counts = rows.select("trusted", F.explode(buckets(F.col("words"))).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")).collect()
    raw, good = [1.0] * BUCKETS, [1.0] * BUCKETS
    for r in counts:
        raw[r["bucket"]] += r["raw"]
        good[r["bucket"]] += r["trusted"]
    if sum(good) == BUCKETS:
        return [0.0] * BUCKETS
    scale = math.log(sum(raw) / sum(good))
    return [math.log(g / r) + scale for g, r in zip(good, raw, strict=True)]


def judge(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``ratio`` and ``kept`` to every row of (doc_id, text).

    A null text has no words and fails. Every row gives one row.
    """
    weights = F.split(F.lit(",".join(f"{x:.5g}" for x in ratios)), ",").cast("array<double>")
    rows = with_counts(docs)
    rows = rows.withColumn("found", buckets(F.col("words")))
    total = F.aggregate("found", F.lit(0.0), lambda s, b: s + F.get(weights, b.cast("int")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("ratio", F.when(F.size("found") > 0, total / F.size("found")).otherwise(0.0))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
        .drop("words", "found")
    )


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document; those labelled good and not toxic are the trusted ones. The ratio stands last."""
    rows = docs.select("doc_id", "text")
    ratios = log_ratios(rows, labels.where("quality = 1 AND toxic = 0"))
    judged = judge(rows, ratios).drop("text")
    return judged.select(*(name for name in judged.columns if name != "ratio"), "ratio")
