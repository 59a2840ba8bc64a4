"""Report jobs over a folder of raw tables.

Every function takes the session and the folder holding the stored raw
tables (``raw_orders.parquet``, ...) and returns the report as a lazy
DataFrame: staging, star schema and aggregation run as one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.keys import spread_null_key
from retail_marts.operators import approx, behaviour, ledger, outlook, quality, reports, staging, star
from retail_marts.operators.reports import JUNE_2017
from retail_marts.plans.models import StarModels
from retail_marts.schemas import DATASETS
from retail_marts.sources.raw import RawTables
from retail_marts.sources.scratch import fresh_folder


def models(spark: SparkSession, raw_dir: str) -> StarModels:
    """The lazy staging models and star schema over a folder of raw tables."""
    return StarModels(spark, RawTables(spark, raw_dir))


# -- staging and marts, computed without storing ---------------------------------


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with an id: renamed timestamps and whole days to delivery."""
    return models(spark, raw_dir).stg_orders


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items with an order id, shipping limit dropped."""
    return models(spark, raw_dir).stg_order_items


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct customer rows with an id, zip dropped."""
    return models(spark, raw_dir).stg_customers


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (product, category) pairs, a missing category read as 'unknown'."""
    return models(spark, raw_dir).stg_products


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with an order id, sequence dropped, no deduplication."""
    return models(spark, raw_dir).stg_payments


def staging_drop_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per staging model: raw rows, NULL-key rows, rows merged by DISTINCT, staged rows."""
    raw = RawTables(spark, raw_dir)
    parts = [staging.drop_report(m, raw[m.source]) for m in staging.MODELS.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def star_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows with customer, product and calendar attributes; no row is lost."""
    m = models(spark, raw_dir)
    return star.star_join(m.fact, m.dim_customer, m.dim_product, m.dim_date)


def orphan_customer_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose customer is NULL or missing from the customer dimension."""
    m = models(spark, raw_dir)
    return star.orphans(m.fact, m.dim_customer, "customer_id")


def orphan_product_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose product is NULL or missing from the product dimension."""
    m = models(spark, raw_dir)
    return star.orphans(m.fact, m.dim_product, "product_id")


def fact_orders_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of fact rows (0 for an empty fact)."""
    return models(spark, raw_dir).fact.agg(F.count(F.lit(1)).alias("fact_orders_count"))


def raw_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each of the six raw tables, labelled 'orders', 'order_items', ..."""
    raw = RawTables(spark, raw_dir)
    parts = [
        raw[name].agg(F.lit(name).alias("tbl"), F.count(F.lit(1)).alias("row_count"))
        for name in DATASETS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- gates, as reports (they never raise here) ----------------------------------


def dq_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate row: fails when the fact is empty."""
    return quality.row_count_gate(models(spark, raw_dir).fact)


def dq_orphaned_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate row: fact rows without a customer; fails above 0."""
    m = models(spark, raw_dir)
    return quality.orphaned_customers_gate(m.fact, m.dim_customer)


def dq_orphaned_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate row: fact rows without a product; fails above 0."""
    m = models(spark, raw_dir)
    return quality.orphaned_products_gate(m.fact, m.dim_product)


def dq_calendar_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate row: fact rows whose order date has no calendar day (reported only)."""
    m = models(spark, raw_dir)
    return quality.calendar_coverage_gate(m.fact, m.dim_date)


def dq_duplicate_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate rows: dimension keys held by more than one row (reported only)."""
    m = models(spark, raw_dir)
    return quality.duplicate_key_gate(m.dim_customer, "customer_id", "duplicate_customer_keys").unionByName(
        quality.duplicate_key_gate(m.dim_product, "product_id", "duplicate_product_keys")
    )


def star_verification(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows and both orphan counts in one row, never raising."""
    m = models(spark, raw_dir)
    return verification_counts(m.fact, m.dim_customer, m.dim_product)


def verification_counts(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows and both orphan counts in one row, nothing asserted.

    The fact is built once: it looks its keys up in the distinct keys of each
    dimension, and one aggregate counts the rows and the misses.
    """
    customers = dim_customer.select(F.col("customer_id").alias("_customer")).distinct()
    products = dim_product.select(F.col("product_id").alias("_product")).distinct()
    found = (
        fact.select("customer_id", "product_id", "order_id")
        .join(customers, spread_null_key("customer_id", "order_id", "product_id") == F.col("_customer"), "left")
        .join(products, spread_null_key("product_id", "order_id", "customer_id") == F.col("_product"), "left")
    )
    return found.agg(
        F.count(F.lit(1)).alias("fact_orders_count"),
        F.count(F.when(F.col("_customer").isNull(), 1)).alias("orphaned_customers"),
        F.count(F.when(F.col("_product").isNull(), 1)).alias("orphaned_products"),
    )


# -- dashboard and analysis reports ----------------------------------------------


def customer_spend(
    spark: SparkSession, raw_dir: str, start: str = JUNE_2017[0], end: str = JUNE_2017[1]
) -> DataFrame:
    """Item spend per customer id over an inclusive order-date range."""
    return reports.customer_spend(models(spark, raw_dir).fact, start, end)


def customer_spend_by_person(
    spark: SparkSession, raw_dir: str, start: str = JUNE_2017[0], end: str = JUNE_2017[1]
) -> DataFrame:
    """Spend and distinct orders per person over an order-date range."""
    m = models(spark, raw_dir)
    return reports.customer_spend_by_person(m.fact, m.dim_customer, start, end)


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per calendar month of the order date."""
    return reports.monthly_revenue(models(spark, raw_dir).fact)


def revenue_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per customer state."""
    m = models(spark, raw_dir)
    return reports.revenue_by_state(m.fact, m.dim_customer)


def kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total revenue, distinct orders and mean delivery days (item grain)."""
    return reports.kpis(models(spark, raw_dir).fact)


def avg_delivery_days_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean delivery days with each order counted once."""
    return reports.avg_delivery_days_per_order(models(spark, raw_dir).fact)


def top_categories(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the highest revenue, ranked."""
    m = models(spark, raw_dir)
    return reports.top_categories(m.fact, m.dim_product, k)


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three dashboard cards per calendar month."""
    return reports.monthly_kpis(models(spark, raw_dir).fact)


def revenue_by_state_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per customer state and calendar month."""
    m = models(spark, raw_dir)
    return reports.revenue_by_state_month(m.fact, m.dim_customer)


def delivery_days_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean delivery days per customer state, with the rows counted."""
    m = models(spark, raw_dir)
    return reports.delivery_days_by_state(m.fact, m.dim_customer)


def top_categories_by_month(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The k highest-revenue categories within each month."""
    m = models(spark, raw_dir)
    return reports.top_categories_by_month(m.fact, m.dim_product, k)


def quarterly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and item rows per calendar quarter."""
    m = models(spark, raw_dir)
    return reports.quarterly_revenue(m.fact, m.dim_date)


def revenue_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, item rows and distinct orders per weekday name."""
    m = models(spark, raw_dir)
    return reports.revenue_by_weekday(m.fact, m.dim_date)


def seller_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, freight, item rows and distinct orders per seller."""
    return reports.seller_revenue(models(spark, raw_dir).fact)


def payment_totals_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, amount, mean instalments and distinct orders per payment type."""
    return reports.payment_totals_by_type(models(spark, raw_dir).stg_payments)


# -- approximate counts ----------------------------------------------------------


def approx_order_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct orders of the fact."""
    return approx.approx_order_count(models(spark, raw_dir).fact)


def approx_monthly_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per month."""
    return approx.approx_monthly_orders(models(spark, raw_dir).fact)


def approx_spend_customers(
    spark: SparkSession, raw_dir: str, start: str = JUNE_2017[0], end: str = JUNE_2017[1]
) -> DataFrame:
    """Estimated spending customers in a date range, with their exact spend."""
    return approx.approx_spend_customers(models(spark, raw_dir).fact, start, end)


# -- further analysis ------------------------------------------------------------


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: item charges against payments, with the difference and a status."""
    m = models(spark, raw_dir)
    return reports.payment_reconciliation(m.stg_orders, m.stg_order_items, m.stg_payments)


def late_delivery_rate_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered and late orders per customer state and purchase month."""
    m = models(spark, raw_dir)
    return reports.late_delivery_rate_by_state(m.stg_orders, m.dim_customer)


def repeat_customer_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New and returning persons per month of their first purchase."""
    m = models(spark, raw_dir)
    return reports.repeat_customer_share(m.stg_orders, m.dim_customer)


def seller_state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, item rows and sellers per seller state."""
    m = models(spark, raw_dir)
    return reports.seller_state_revenue(m.fact, RawTables(spark, raw_dir).sellers)


def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, freight and freight share per category and month."""
    m = models(spark, raw_dir)
    return reports.freight_share_by_category(m.fact, m.dim_product)


def payment_type_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment rows and amount per customer state and payment type."""
    m = models(spark, raw_dir)
    return reports.payment_type_by_state(m.stg_payments, m.stg_orders, m.dim_customer)


def seller_handover(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: items handed to the carrier, and those handed over late."""
    raw = RawTables(spark, raw_dir)
    return reports.seller_handover(raw.orders, raw.order_items)


# -- customers' behaviour and the raw layer's references --------------------------


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: days since the last order, orders and spend, each scored from 1 to 5."""
    return behaviour.customer_rfm(ledger.customer_items(RawTables(spark, raw_dir)))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, with the lift over chance."""
    m = models(spark, raw_dir)
    return behaviour.products_bought_together(m.stg_orders, m.stg_order_items)


def order_stage_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typical and slow hours of each delivery stage by purchase month, each order counted once."""
    return behaviour.order_stage_durations(ledger.one_per_key(RawTables(spark, raw_dir)["orders"], "order_id"))


def raw_reference_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reference between raw tables: child rows, NULL keys, orphans and parents never used."""
    raw = RawTables(spark, raw_dir)
    parts = [
        quality.reference_audit(raw[child].select(key), raw[parent].select(key), key, f"{child}.{key}")
        for child, key, parent in quality.REFERENCES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- what is still to come ----------------------------------------------------------


def instalment_cash_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money that arrives in each month, past and coming, when payments are made in monthly instalments."""
    raw = RawTables(spark, raw_dir)
    return outlook.instalment_cash_flow(ledger.one_per_key(raw["payments"], "order_id", "payment_sequential"), ledger.one_per_key(raw["orders"], "order_id"))


def order_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders on their way and overdue, for each customer state and day."""
    raw = RawTables(spark, raw_dir)
    return outlook.order_backlog(ledger.one_per_key(raw["orders"], "order_id"), ledger.one_per_key(raw["customers"], "customer_id"))


def late_delivery_risk(spark: SparkSession, raw_dir: str, cutoff: str = "2018-07-01", model_path: str | None = None) -> DataFrame:
    """How likely each order bought on or after the cutoff is to arrive late, learned from the orders before it.

    The model is stored at ``model_path`` (by default a new folder under the
    session's shared one) and can be loaded to score later orders.
    """
    raw = RawTables(spark, raw_dir)
    parents = (ledger.one_per_key(raw[name], key) for name, key in (("products", "product_id"), ("sellers", "seller_id"), ("customers", "customer_id")))
    rows = outlook.purchase_features(ledger.one_per_key(raw["orders"], "order_id"), ledger.one_per_key(raw["order_items"], *ledger.ITEM_KEY), *parents)
    model = outlook.fit_late_risk(rows, cutoff)
    if model:
        model.save(model_path or fresh_folder(spark, "late-risk"))
    return outlook.late_risk(rows.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("date")), model)
