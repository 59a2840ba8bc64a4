"""Staging models: light cleaning of the raw tables.

Each model is one specification (source table, key, output expressions and
whether the projected rows are made distinct). The same specification gives
the lazy DataFrame over a raw DataFrame and the SQL of the catalog view over
the stored raw table, so both always agree.

Rules shared by all five models: rows whose key is NULL are dropped; values
are copied byte for byte (no trimming, case or Unicode normalisation); and
``DISTINCT`` covers the whole projected row, never the key alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StagingModel:
    name: str
    source: str
    key: str
    columns: tuple[tuple[str, str], ...]
    distinct: bool = False

    @property
    def output_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.columns)

    def _select_list(self) -> str:
        return ",\n  ".join(
            expr if expr == name else f"{expr} AS {name}" for name, expr in self.columns
        )

    def apply(self, raw: DataFrame) -> DataFrame:
        """The model over a raw DataFrame."""
        rows = raw.where(F.col(self.key).isNotNull()).selectExpr(
            *(expr if expr == name else f"{expr} AS {name}" for name, expr in self.columns)
        )
        return rows.distinct() if self.distinct else rows

    def view_sql(self, raw_table: str) -> str:
        """SELECT statement of the catalog view over a stored raw table."""
        distinct = "DISTINCT " if self.distinct else ""
        return (
            f"SELECT {distinct}\n  {self._select_list()}\n"
            f"FROM {raw_table}\nWHERE {self.key} IS NOT NULL"
        )


STG_ORDERS = StagingModel(
    name="stg_orders",
    source="orders",
    key="order_id",
    columns=(
        ("order_id", "order_id"),
        ("customer_id", "customer_id"),
        ("order_status", "order_status"),
        ("purchase_ts", "CAST(order_purchase_timestamp AS TIMESTAMP_NTZ)"),
        ("approved_ts", "CAST(order_approved_at AS TIMESTAMP_NTZ)"),
        ("delivered_ts", "CAST(order_delivered_customer_date AS TIMESTAMP_NTZ)"),
        ("estimated_delivery_ts", "CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ)"),
        # whole days = midnights crossed; NULL while undelivered, never clamped
        (
            "delivery_days",
            "datediff(CAST(order_delivered_customer_date AS DATE), "
            "CAST(order_purchase_timestamp AS DATE))",
        ),
    ),
)

STG_ORDER_ITEMS = StagingModel(
    name="stg_order_items",
    source="order_items",
    key="order_id",
    columns=(
        ("order_id", "order_id"),
        ("order_item_id", "order_item_id"),
        ("product_id", "product_id"),
        ("seller_id", "seller_id"),
        ("price", "price"),
        ("freight_value", "freight_value"),
    ),
)

STG_CUSTOMERS = StagingModel(
    name="stg_customers",
    source="customers",
    key="customer_id",
    columns=(
        ("customer_id", "customer_id"),
        ("customer_unique_id", "customer_unique_id"),
        ("customer_city", "customer_city"),
        ("customer_state", "customer_state"),
    ),
    distinct=True,
)

STG_PRODUCTS = StagingModel(
    name="stg_products",
    source="products",
    key="product_id",
    columns=(
        ("product_id", "product_id"),
        # the default replaces NULL only, and is applied before DISTINCT
        ("product_category_name", "COALESCE(product_category_name, 'unknown')"),
    ),
    distinct=True,
)

STG_PAYMENTS = StagingModel(
    name="stg_payments",
    source="payments",
    key="order_id",
    columns=(
        ("order_id", "order_id"),
        ("payment_type", "payment_type"),
        ("payment_installments", "payment_installments"),
        ("payment_value", "payment_value"),
    ),
)

MODELS: dict[str, StagingModel] = {
    m.name: m for m in (STG_ORDERS, STG_ORDER_ITEMS, STG_CUSTOMERS, STG_PRODUCTS, STG_PAYMENTS)
}


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return STG_ORDERS.apply(raw_orders)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return STG_ORDER_ITEMS.apply(raw_order_items)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return STG_CUSTOMERS.apply(raw_customers)


def stg_products(raw_products: DataFrame) -> DataFrame:
    return STG_PRODUCTS.apply(raw_products)


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    return STG_PAYMENTS.apply(raw_payments)


def drop_report(model: StagingModel, raw: DataFrame) -> DataFrame:
    """One row accounting for the rows a staging model removes.

    raw_rows and null_key_rows come from one pass over the raw table;
    staged_rows counts the model's rows; merged_rows is what the distinct step
    absorbed (0 for models without one).
    """
    zero = F.lit(0).cast("bigint")
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col(model.key).isNull(), 1)).alias("null_key_rows"),
        zero.alias("staged_rows"),
    )
    if model.distinct:
        staged = model.apply(raw).agg(
            zero.alias("raw_rows"), zero.alias("null_key_rows"), F.count(F.lit(1)).alias("staged_rows")
        )
        totals = raw_counts.unionByName(staged).agg(
            *(F.sum(c).alias(c) for c in ("raw_rows", "null_key_rows", "staged_rows"))
        )
    else:
        # without a distinct step every row with a key is staged
        totals = raw_counts.withColumn("staged_rows", F.col("raw_rows") - F.col("null_key_rows"))
    return totals.select(
        F.lit(model.name).alias("model"),
        "raw_rows",
        "null_key_rows",
        (F.col("raw_rows") - F.col("null_key_rows") - F.col("staged_rows")).alias("merged_rows"),
        "staged_rows",
    )
