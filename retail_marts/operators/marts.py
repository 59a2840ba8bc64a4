"""The star schema: calendar, customer and product dimensions and the fact.

The fact has one row per order item and no key: identical rows are real and
are never deduplicated. Its join is inner, so orders without items and items
without an order are absent, and no order status is filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.dates import calendar_columns
from retail_marts.schemas import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS

CALENDAR_START = "2016-01-01"
CALENDAR_DAYS = 2000


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day for ``days`` days from ``start``, gap-free.

    Its size is fixed by the parameters, never by the data, so it is the one
    dimension that is always safe to broadcast.
    """
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(0, days, 1, numPartitions=1)
        .select(day.alias("date_day"))
        .select("date_day", *calendar_columns(F.col("date_day")))
    )


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension: the staged customers as they are.

    A customer_id can occur more than once when its city or state text differs.
    """
    return stg_customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Product dimension: the staged products as they are."""
    return stg_products.select(*DIM_PRODUCT_COLUMNS)


def fact_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Item-grain fact: staged orders inner-joined to staged items on order_id.

    Item columns: order_id, product_id, seller_id, price, freight_value; order
    columns: customer_id, delivery_days, order_status and order_date (the
    calendar date of the purchase). Both sides shuffle on order_id, a key with
    about one row per order on each side, so no partition is hot.
    """
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        F.col("purchase_ts").cast("date").alias("order_date"),
        "delivery_days",
        "order_status",
    )
    items = stg_order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    return orders.join(items, "order_id", "inner").select(*FACT_COLUMNS)
