"""The monthly revenue trend kept current while fact rows stream in.

A streaming aggregation by (year, month) of order_date keeps one exact
running sum per month in its state, so a row for an old month that arrives
late still counts. After each micro-batch the complete result, one row per
month, is stored as a new version of a warehouse table, so readers always see
the trend as of a whole batch; versions two batches old are deleted. The query's checkpoint holds the state and
progress; a restarted query continues from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_marts.operators import reports
from retail_marts.schemas import FACT_SCHEMA_DDL
from retail_marts.sources.warehouse import MARTS, Warehouse

RESULT_TABLE = "monthly_revenue_live"


def monthly_revenue_stream(spark: SparkSession, fact_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FACT_SCHEMA_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reports.monthly_revenue(reader.parquet(fact_dir))


def start(
    wh: Warehouse,
    fact_dir: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start keeping ``<marts>.monthly_revenue_live`` current."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # versions superseded by the previous batch go first; the one readers
        # use now stays until the next batch has replaced it
        wh.vacuum()
        wh.replace_table(MARTS, RESULT_TABLE, batch)

    writer = (
        monthly_revenue_stream(wh.spark, fact_dir, files_per_batch)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(spark: SparkSession, fact_dir: str, target: str) -> DataFrame:
    """Process every fact file one batch at a time; return the final trend."""
    import uuid

    wh = Warehouse(spark, f"{target.rstrip('/')}/warehouse", prefix=f"rm{uuid.uuid4().hex[:10]}")
    wh.create_namespaces()
    start(wh, fact_dir, f"{target.rstrip('/')}/_progress", available_now=True, files_per_batch=1).awaitTermination()
    return wh.mart(RESULT_TABLE)
