"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.sources.files import delete
from retail_marts.sources.scratch import fresh_folder


#: Where ``stored`` put each table that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a new table in the session's shared folder."""
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    table = frame.sparkSession.read.parquet(path)
    _folders[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote, once nothing reads it any more."""
    delete(table.sparkSession, _folders.pop(table))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): columns node, component.

    Each step gives every node the smallest label among its neighbours, then
    that label's own label, so chains shorten by half and more. Labels are
    written after each step; lost executors cost no more than that step.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = stored(nearer.join(jump, "component", "left").select("node", F.least("component", "further").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
