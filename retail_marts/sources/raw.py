"""The raw layer as stored Parquet: one ``raw_<dataset>.parquet`` per dataset.

Tables are read with their declared schema, so a stored table with other
column types fails at once instead of flowing on with the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.schemas import DATASETS


def raw_location(folder: str, dataset: str) -> str:
    """Where a dataset's raw table is stored inside a folder of raw tables."""
    return f"{folder.rstrip('/')}/{DATASETS[dataset].stored_name}.parquet"


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One raw table, typed by its declared schema."""
    return spark.read.schema(DATASETS[dataset].schema).parquet(raw_location(folder, dataset))


class RawTables:
    """Lazy access to the six raw tables of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, dataset: str) -> DataFrame:
        return read_raw(self.spark, self.folder, dataset)

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def payments(self) -> DataFrame:
        return self["payments"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]
