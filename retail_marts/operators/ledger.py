"""The item ledger: every sold item once, whatever the raw tables repeat.

The star schema keeps repeated raw rows, as its reports mirror what was
loaded. Here one raw row counts for each key, so revenue per item is counted
once. Which row that is depends on the rows' values alone, never on their
order or number.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.keys import spread_null_key
from retail_marts.operators import staging

ITEM_KEY = ("order_id", "order_item_id")

LEDGER_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "product_id",
    "product_category_name",
    "seller_id",
    "seller_state",
    "order_date",
    "order_status",
    "delivery_days",
    "price",
    "freight_value",
)


def has_key(*keys: str):
    return reduce(and_, (F.col(k).isNotNull() for k in keys))


def one_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """The row with the fewest NULLs for each key; of several, the smallest by its columns in order, NULLs last.

    Rows with a NULL in their key are left out. The choice is a minimum, so
    each task reduces the copies of a key before anything is shuffled.
    """
    nulls = reduce(add, (F.col(c).isNull().cast("int") for c in rows.columns))
    ordered = [part for c in rows.columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = rows.where(has_key(*keys)).groupBy(*keys).agg(F.min(F.struct(nulls.alias("nulls"), *ordered)).alias("best"))
    return best.select(*(F.col(f"best.{c}").alias(c) for c in rows.columns))


def items_without_key(raw_order_items: DataFrame) -> DataFrame:
    """Item rows that can't be in the ledger, as their order or item number is missing."""
    return raw_order_items.where(~has_key(*ITEM_KEY))


def look_up(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add the parents' columns by a key that is unique among them; rows without a parent stay."""
    keyed = rows.withColumn("_key", spread_null_key(key, *ITEM_KEY))
    return keyed.join(parents.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")


def customer_items(raw: dict) -> DataFrame:
    """The counting item rows with what their order and its customer give."""
    items = one_per_key(raw["order_items"], *ITEM_KEY)
    orders = staging.stg_orders(one_per_key(raw["orders"], "order_id")).select(
        "order_id", "customer_id", F.col("purchase_ts").cast("date").alias("order_date"), "order_status", "delivery_days"
    )
    customers = one_per_key(raw["customers"], "customer_id").select("customer_id", "customer_unique_id", "customer_state")
    return look_up(items.join(orders, "order_id", "left"), customers, "customer_id")


def item_ledger(raw: dict) -> DataFrame:
    """One wide row for each item key, from the raw tables by dataset name.

    A missing order, customer, product or seller leaves NULLs in the columns it
    would give; a product without a category is 'unknown'.
    """
    products = staging.stg_products(one_per_key(raw["products"], "product_id"))
    sellers = one_per_key(raw["sellers"], "seller_id").select("seller_id", "seller_state")
    return look_up(look_up(customer_items(raw), products, "product_id"), sellers, "seller_id").select(*LEDGER_COLUMNS)
