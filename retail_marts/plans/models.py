"""The star schema as lazy DataFrames over any raw layer.

``StarModels`` chains staging, dimensions and fact without storing anything,
so one Spark plan runs from the raw scans to a report and Catalyst can push
filters and column pruning all the way into the Parquet readers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import marts, staging


class StarModels:
    """Staging models, dimensions and fact derived from raw DataFrames."""

    def __init__(self, spark: SparkSession, raw):
        """``raw`` maps a dataset name (``orders``, ...) to its raw DataFrame."""
        self.spark = spark
        self.raw = raw

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["payments"])

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_orders(self.stg_orders, self.stg_order_items)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)


class StoredModels:
    """The same models read from a warehouse: staging views and stored marts.

    Reports built on it scan the stored fact and dimensions instead of
    recomputing the fact join from the raw tables.
    """

    def __init__(self, wh):
        self.spark = wh.spark
        self.wh = wh

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("stg_"):
            return self.wh.staging(name)
        if name == "fact":
            return self.wh.mart("fact_orders")
        if name in ("dim_customer", "dim_product", "dim_date"):
            return self.wh.mart(name)
        raise AttributeError(name)
