"""File-system checks through Hadoop's FileSystem API, for any URI Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """True when a file or folder exists at ``location``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return bool(path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its success marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def delete(spark: SparkSession, location: str) -> bool:
    """Delete a folder and everything in it; True when something was deleted."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return bool(path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True))
