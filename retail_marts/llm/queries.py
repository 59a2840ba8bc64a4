"""The text-preparation jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import bpe_codec, byte_codec, html_text, language_id, lexical_search, license_scan, ngram_jaccard, packing, quality_rules, token_counts, warc
from retail_marts.sources.scratch import fresh_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.document_languages(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, likelihood ratio and verdict for every document."""
    return quality_rules.document_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training windows."""
    return packing.pack_documents(documents(spark, folder), packing.ranks_path())


def word_bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids in the lower-case word vocabulary, and of their decoded text."""
    return bpe_codec.round_trips(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(pages(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the session's shared folder, and list what the archives hold."""
    archives = fresh_folder(spark, "archives")
    warc.write(pages(spark, folder), archives)
    return warc.archive_index(spark, archives)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return ngram_jaccard.link(documents(spark, folder), n=4, percent=85)


def byte_bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids in the byte-level vocabulary, and of the bytes decoded from them."""
    vocabulary = packing.ranks_path()
    found = byte_codec.decode(byte_codec.encode(documents(spark, folder), vocabulary), vocabulary)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return found.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
