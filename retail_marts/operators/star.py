"""Joins of the fact to its dimensions.

Join strategy is left to Spark: the customer and product dimensions grow with
the data, so they are never force-broadcast. The planner broadcasts a side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and adaptive execution re-plans with the measured size of each shuffle stage,
splitting skewed partitions (one product holds several percent of all items).
The calendar is bounded by construction and is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.keys import spread_null_key
from retail_marts.schemas import FACT_COLUMNS

# columns that vary between fact rows, used to spread rows whose key is NULL
_SPREAD_BY = ("order_id", "seller_id", "price")

STAR_COLUMNS = FACT_COLUMNS + (
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "product_category_name",
    "year",
    "month",
    "day",
    "day_name",
    "month_name",
    "quarter",
)


def star_join(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Wide reporting rows; every fact row is kept.

    A fact row without a match in a dimension gets NULLs in its columns; a
    row matching several dimension rows appears once per match.
    """
    customers = dim_customer.select(
        F.col("customer_id").alias("_ck"), "customer_unique_id", "customer_city", "customer_state"
    )
    products = dim_product.select(F.col("product_id").alias("_pk"), "product_category_name")
    calendar = F.broadcast(
        dim_date.select(
            F.col("date_day").alias("order_date"),
            "year",
            "month",
            "day",
            "day_name",
            "month_name",
            "quarter",
        )
    )
    keyed = fact.withColumn("_ck", spread_null_key("customer_id", *_SPREAD_BY)).withColumn(
        "_pk", spread_null_key("product_id", *_SPREAD_BY)
    )
    return (
        keyed.join(customers, "_ck", "left")
        .join(products, "_pk", "left")
        .join(calendar, "order_date", "left")
        .select(*STAR_COLUMNS)
    )


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or matches no dimension row.

    An anti join: each fact row is returned at most once, however many
    dimension rows share a key, and a NULL key never matches (NULL keys are
    spread over many tasks rather than hashed to one).
    """
    spread = [c for c in _SPREAD_BY if c in fact.columns and c != key] or [c for c in fact.columns if c != key]
    keyed = fact.withColumn("_k", spread_null_key(key, *spread))
    return keyed.join(dim.select(F.col(key).alias("_k")), "_k", "left_anti").select(*fact.columns)


def on_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose order date is a day of the calendar, with its attributes."""
    calendar = F.broadcast(dim_date.withColumnRenamed("date_day", "order_date"))
    return fact.join(calendar, "order_date", "inner")
