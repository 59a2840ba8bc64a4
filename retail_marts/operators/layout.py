"""Table layout: clustering a stored table on a key, measuring it, reusing results.

Clustering range-partitions the rows on the key and sorts each partition, so
every written file covers one contiguous key range. Parquet keeps min/max
statistics per row group and file, so a range filter on the key skips every
file and row group whose range misses it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.paths import scanned_file_path


def cluster_by(df: DataFrame, key: str | list[str], files: int) -> DataFrame:
    """Rows of ``df`` range-partitioned on ``key`` into at most ``files`` parts, sorted.

    ``key`` is a column or a list of columns (ordered lexicographically). Rows
    with equal keys are two halves that each land in one partition, so a key
    with very many rows is written by two tasks and the key ranges of two
    parts never share more than a boundary value. NULL keys stay together, first.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    keys = [key] if isinstance(key, str) else key
    order = [F.col(k).asc_nulls_first() for k in keys]
    half = F.when(F.col(keys[0]).isNotNull(), F.pmod(F.xxhash64(*df.columns), F.lit(2)))
    return df.repartitionByRange(files, *order, half).sortWithinPartitions(*order)


FILE_UNIT = "_metadata.file_path"


def file_ranges(table: DataFrame, key: str, unit: str = FILE_UNIT) -> DataFrame:
    """Per data file of a stored table: the min and max of its non-NULL keys.

    ``unit`` names the column that tells files apart; any other column can
    stand in for it (for example to measure a planned layout before writing).
    """
    file = scanned_file_path() if unit == FILE_UNIT else F.col(unit)
    return table.select(file.alias("file"), F.col(key).alias("k")).groupBy("file").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi")
    )


def running_totals(df: DataFrame, order: str, values: list[str], parts: int | None = None) -> DataFrame:
    """Add ``<value>_upto``: the sum of each value over all rows up to this one by ``order``.

    ``order`` must be unique. The rows are range-partitioned on it; each
    partition's totals (one row per partition) give the offset of the rows
    before it, and a window inside each partition adds the rest, so no task
    ever holds more than one range of the rows.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id())
    totals = ranged.groupBy("_part").agg(*(F.sum(v).alias(f"_t_{v}") for v in values))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *(F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values)
    )
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns, *((F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"{v}_upto") for v in values)
    )


def clustering_info(table: DataFrame, key: str, unit: str = FILE_UNIT) -> DataFrame:
    """Clustering health of a stored table on ``key``, from each file's key range.

    A file's overlaps are the other ranged files whose range meets its own; its
    depth is the number of ranged files whose range contains its ``lo``. Both
    come from counts of range ends at or below each key value: overlaps =
    #(lo <= hi_i) - #(hi < lo_i) - 1 and depth = #(lo <= lo_i) - #(hi < lo_i).
    Those counts are running sums over the distinct range ends, at most two
    per file (``running_totals``), so no pair of files is ever formed. Files
    whose keys are all NULL count only in total_files.
    """
    files = file_ranges(table, key, unit)
    ranged = files.where(F.col("lo").isNotNull())
    ends = ranged.select(F.col("lo").alias("v"), F.lit(1).alias("is_lo"), F.lit(0).alias("is_hi")).unionByName(
        ranged.select(F.col("hi").alias("v"), F.lit(0).alias("is_lo"), F.lit(1).alias("is_hi"))
    )
    per_value = ends.groupBy("v").agg(F.sum("is_lo").alias("n_lo"), F.sum("is_hi").alias("n_hi"))
    cumulative = running_totals(per_value, "v", ["n_lo", "n_hi"])
    counts = cumulative.select(
        "v",
        F.col("n_lo_upto").alias("lo_le"),
        (F.col("n_hi_upto") - F.col("n_hi")).alias("hi_lt"),
    )
    at_lo = counts.select(
        F.col("v").alias("lo"), F.col("lo_le").alias("lo_le_lo"), F.col("hi_lt").alias("hi_lt_lo")
    )
    at_hi = counts.select(F.col("v").alias("hi"), F.col("lo_le").alias("lo_le_hi"))
    measured = ranged.join(at_lo, "lo").join(at_hi, "hi").select(
        "file",
        (F.col("lo") == F.col("hi")).alias("constant"),
        (F.col("lo_le_hi") - F.col("hi_lt_lo") - 1).alias("overlaps"),
        (F.col("lo_le_lo") - F.col("hi_lt_lo")).alias("depth"),
    )
    # unranged files join to NULL measures, which the averages ignore
    return files.join(measured, "file", "left").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count(F.when(F.col("constant"), 1)).alias("constant_files"),
        F.avg("overlaps").alias("avg_overlaps"),
        F.avg("depth").alias("avg_depth"),
        F.max("depth").cast("bigint").alias("max_depth"),
    )


@contextmanager
def reuse(df: DataFrame, enabled: bool = True, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep a computed result for reuse while the block runs, then release it.

    While kept, any query whose plan matches ``df`` (for example the same
    report built again) reads the kept result instead of recomputing it. After
    release the next run recomputes and so sees any change of the input.
    Lost blocks are recomputed from lineage, so losing an executor costs time,
    never rows.
    """
    if not enabled:
        yield df
        return
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def matching_files(ranges: DataFrame, lo, hi) -> list[str]:
    """Files whose key range meets [lo, hi] (files with only NULL keys never do).

    Only file paths reach the driver: one short string per data file, like
    the file listing Spark itself keeps for every table it reads.
    """
    meets = ranges.where((F.col("lo") <= F.lit(hi)) & (F.col("hi") >= F.lit(lo)))
    return [r.file for r in meets.select("file").collect()]
