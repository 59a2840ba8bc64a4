"""Incremental stage loads: each run loads only files not loaded before.

A run is the stage-ingest stream with an available-now trigger: it takes
every file that landed since the last run, appends its rows to the raw
tables (one folder per batch) and its rejected lines beside them, then stops.
The stream's checkpoint records which files were loaded, so a run stopped at
any point is simply started again: committed batches are skipped and the rest
are loaded, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming import stage_ingest


def load_new_files(
    spark: SparkSession, stage_root: str, target: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> None:
    """Load every stage file not loaded into ``target`` before; returns when done.

    With a ``warehouse``, its raw tables and rejects tables grow by what was loaded.
    """
    for query in stage_ingest.start_all(spark, stage_root, target, True, files_per_batch, warehouse):
        query.awaitTermination()


def raw_table(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """A raw table as loaded incrementally so far."""
    return stage_ingest.read_rows(spark, target, dataset)


def load_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per dataset: files loaded, rows loaded and lines rejected over all runs."""
    totals = stage_ingest.file_reports(spark, target).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files_loaded"),
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return stage_ingest._per_dataset(spark, totals).select(
        "dataset",
        *(F.coalesce(c, zero).cast("bigint").alias(c) for c in ("files_loaded", "loaded_rows", "rejected_rows")),
    )
