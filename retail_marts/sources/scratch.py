"""Shared working folders.

Jobs that need somewhere to write (warehouse tables, stream progress records,
lineage cuts) use the folder the cluster names in ``spark.checkpoint.dir``:
it is shared by all executors and survives the loss of any one of them. The
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the whole cluster"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_part(location: str) -> str:
    """The path of a location without its scheme and authority, no trailing slash."""
    parsed = urlparse(location)
    return (parsed.path if parsed.scheme else location).rstrip("/")
