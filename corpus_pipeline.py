"""From raw documents to packed training windows: each stage's rows are written and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import language_id, ngram_jaccard, packing, quality_rules
from retail_marts.llm.components import stored

#: A text whose n-grams are so much less likely than those of its language is in another one.
LEAST_FIT = -2.5


def plain(docs: DataFrame) -> DataFrame:
    """The documents with numbers for names of all other columns than doc_id and text, so that none clashes with a stage's own."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column{k}" for k, c in enumerate(docs.columns)))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised: those with letters, a clear winner among the languages, and like its texts."""
    rows = plain(docs)
    found = language_id.identify(rows, language_id.fit(docs))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5) & (F.col("fit") >= LEAST_FIT)).select(rows.columns).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the counting rules and read like those labelled good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 AND toxic = 0")
    rows = plain(docs)
    judged = quality_rules.judge(rows, quality_rules.log_ratios(docs, trusted)).select(*rows.columns, "kept")
    # written first: a filter on the verdict would be planned into its expressions and repeat them for each word
    return stored(judged, "judged").where("kept").select(rows.columns).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most five-word sequences: the one with the smallest doc_id.

    A document is known by its id and text together, so different texts under
    one id are different documents, and copies without an id go like others.
    """
    rows = plain(docs)
    keyed = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = ngram_jaccard.link(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(rows.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training windows."""
    return packing.pack_documents(docs, packing.ranks_path())


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
