"""Continuous ingest of the CSV stage with Structured Streaming.

One streaming query per dataset folder reads newly landed files with the
text file source (the dataset's schema is declared, never inferred: lines are
read as text and typed by the same rules as the batch load). Each micro-batch
numbers its lines, classifies them and writes accepted rows and rejected lines
to its own batch folder, plus a per-file report. The query's checkpoint is the
progress record: every file is taken into exactly one batch, and a batch that
is replayed after a stop finds its folders already committed and skips them,
so no row is written twice and no file is skipped.

With a warehouse, each finished batch also becomes a part of its raw table and
rejects table there, in one catalog update each that a replay repeats without
effect.

Layout under the target folder::

    <dataset>/batch-<id>/load_status=loaded/    accepted rows (raw schema)
    <dataset>/batch-<id>/load_status=rejected/  rejected lines
    _files/<dataset>/batch-<id>/                per-file counts
    _progress/<dataset>/                        streaming checkpoint
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_marts.schemas import DATASETS
from retail_marts.sources.csv_load import LOADED, REJECT_SCHEMA_DDL, REJECTED
from retail_marts.sources.files import committed, exists
from retail_marts.sources.ingest import STORED_LINE_DDL, classify_stage_lines, write_load
from retail_marts.sources.stage import number_lines, text_with_origin
from retail_marts.sources.warehouse import RAW, Warehouse, rejects_table

MAX_FILE_AGE = "36500d"
REPORT_DDL = "dataset string, file_name string, data_lines bigint, loaded_rows bigint, rejected_rows bigint"


def rows_location(target: str, dataset: str) -> str:
    """Glob of the accepted-row folders of every committed batch of a dataset."""
    return f"{target.rstrip('/')}/{dataset}/batch-*/load_status={LOADED}"


def rejects_location(target: str, dataset: str) -> str:
    return f"{target.rstrip('/')}/{dataset}/batch-*/load_status={REJECTED}"


def read_rows(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """Every row ingested so far for a dataset, in its raw schema."""
    return spark.read.schema(DATASETS[dataset].schema).parquet(rows_location(target, dataset))


class BatchLoader:
    """foreachBatch handler loading one micro-batch of one dataset's files."""

    def __init__(self, stage_root: str, target: str, dataset: str, warehouse: Warehouse | None = None):
        self.stage_root = stage_root
        self.target = target.rstrip("/")
        self.dataset = dataset
        self.warehouse = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = f"{self.target}/{self.dataset}/batch-{batch_id:010d}"
        self.load(batch, batch_id, out)
        tables = {LOADED: (self.dataset, DATASETS[self.dataset].schema), REJECTED: (rejects_table(self.dataset), REJECT_SCHEMA_DDL)}
        for status, (table, schema) in tables.items() if self.warehouse else ():
            if exists(batch.sparkSession, f"{out}/load_status={status}"):
                part = "-".join([self.target.rsplit("/", 1)[-1], f"{batch_id:010d}"])
                self.warehouse.append(RAW, table, part, f"{out}/load_status={status}", schema)

    def load(self, batch: DataFrame, batch_id: int, out: str) -> None:
        """Write the batch's rows, rejected lines and file report, unless they are there."""
        spark = batch.sparkSession
        report = f"{self.target}/_files/{self.dataset}/batch-{batch_id:010d}"
        rows_done, report_done = committed(spark, out), committed(spark, report)
        if rows_done and report_done:
            return
        with number_lines(batch, self.stage_root) as numbered:
            # committed rows are never rewritten: a later stream may have read their files
            if not rows_done:
                write_load(classify_stage_lines(numbered.lines, self.dataset), out, mode="overwrite")
            stored = spark.read.schema(STORED_LINE_DDL).parquet(out).groupBy("file_name").agg(
                F.count(F.when(F.col("load_status") == LOADED, 1)).alias("loaded_rows"),
                F.count(F.when(F.col("load_status") == REJECTED, 1)).alias("rejected_rows"),
            )
            numbered.per_file.join(stored, "file_name", "left").select(
                F.lit(self.dataset).alias("dataset"),
                "file_name",
                (F.col("total_lines") - 1).alias("data_lines"),
                F.coalesce("loaded_rows", F.lit(0).cast("bigint")).alias("loaded_rows"),
                F.coalesce("rejected_rows", F.lit(0).cast("bigint")).alias("rejected_rows"),
            ).write.mode("overwrite").parquet(report)


def start(
    spark: SparkSession,
    stage_root: str,
    target: str,
    dataset: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
    processing_time: str = "1 minute",
    warehouse: Warehouse | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting one dataset folder of the stage, into ``warehouse`` as well if given.

    ``available_now`` processes every file present at start (in batches of
    ``files_per_batch``, or of as many files as hold ``bytes_per_batch``) and
    stops; otherwise the query keeps running and picks
    up new files every ``processing_time``.
    """
    # every file counts however old its modification time (the source's
    # default ignores files a week older than the newest one seen)
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    lines = text_with_origin(reader.load(f"{stage_root.rstrip('/')}/{dataset}"))
    writer = (
        lines.writeStream.queryName(f"ingest_{dataset}_{abs(hash(target)) % 10**8}")
        .foreachBatch(BatchLoader(stage_root, target, dataset, warehouse))
        .option("checkpointLocation", f"{target.rstrip('/')}/_progress/{dataset}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_all(
    spark: SparkSession,
    stage_root: str,
    target: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> list[StreamingQuery]:
    """Start one ingest query per dataset folder present in the stage."""
    return [
        start(spark, stage_root, target, name, available_now, files_per_batch, warehouse=warehouse)
        for name in DATASETS
        if exists(spark, f"{stage_root.rstrip('/')}/{name}")
    ]


def file_reports(spark: SparkSession, target: str) -> DataFrame:
    """Per ingested file: dataset, data_lines, loaded_rows, rejected_rows."""
    location = f"{target.rstrip('/')}/_files"
    if not exists(spark, location):
        return spark.createDataFrame([], REPORT_DDL)
    return spark.read.schema(REPORT_DDL).parquet(f"{location}/*/batch-*")


def _per_dataset(spark: SparkSession, totals: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(n,) for n in DATASETS], "dataset string")
    return names.join(totals, "dataset", "left")


def ingest_totals(spark: SparkSession, target: str) -> DataFrame:
    """Loaded and rejected rows per dataset over every batch so far."""
    totals = file_reports(spark, target).groupBy("dataset").agg(
        F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejected_rows").alias("rejected_rows")
    )
    zero = F.lit(0).cast("bigint")
    return _per_dataset(spark, totals).select(
        "dataset",
        F.coalesce("loaded_rows", zero).cast("bigint").alias("loaded_rows"),
        F.coalesce("rejected_rows", zero).cast("bigint").alias("rejected_rows"),
    )
