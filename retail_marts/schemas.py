"""Declared schemas of the raw layer and column lists of the models.

Raw tables are typed on load and never inferred. Every column is nullable
and no key is declared: integrity is checked after the build by the gates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _D, _T = StringType(), LongType(), DoubleType(), TimestampNTZType()

RAW_ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _T),
    ("order_approved_at", _T),
    ("order_delivered_carrier_date", _T),
    ("order_delivered_customer_date", _T),
    ("order_estimated_delivery_date", _T),
)

RAW_ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _L),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _T),
    ("price", _D),
    ("freight_value", _D),
)

RAW_CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

# The two "lenght" columns keep the spelling of the source files.
RAW_PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _D),
    ("product_description_lenght", _D),
    ("product_photos_qty", _D),
    ("product_weight_g", _D),
    ("product_length_cm", _D),
    ("product_height_cm", _D),
    ("product_width_cm", _D),
)

RAW_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _L),
    ("payment_type", _S),
    ("payment_installments", _L),
    ("payment_value", _D),
)

RAW_SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)


@dataclass(frozen=True)
class Dataset:
    """One raw dataset: its stage folder, raw table name and declared schema."""

    name: str
    schema: StructType
    # key the warehouse may bucket the stored raw table on (the fact join key)
    bucket_key: str | None = None

    @property
    def stored_name(self) -> str:
        """File-level name of the table in a folder of raw tables."""
        return f"raw_{self.name}"


DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (
        Dataset("orders", RAW_ORDERS, bucket_key="order_id"),
        Dataset("order_items", RAW_ORDER_ITEMS, bucket_key="order_id"),
        Dataset("customers", RAW_CUSTOMERS),
        Dataset("products", RAW_PRODUCTS),
        Dataset("payments", RAW_PAYMENTS),
        Dataset("sellers", RAW_SELLERS),
    )
}

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_date",
    "price",
    "freight_value",
    "delivery_days",
    "order_status",
)

DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_city", "customer_state")
DIM_PRODUCT_COLUMNS = ("product_id", "product_category_name")
DIM_DATE_COLUMNS = ("date_day", "year", "month", "day", "day_name", "month_name", "quarter")

FACT_SCHEMA_DDL = (
    "order_id string, customer_id string, product_id string, seller_id string, "
    "order_date date, price double, freight_value double, delivery_days int, "
    "order_status string"
)
