"""The star schema and reports on hand-written edge cases."""

from __future__ import annotations

import pytest

from retail_marts.operators import reports
from retail_marts.plans import analytics
from tests.edge_data import write_raw_folder


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw_folder(spark, str(tmp_path_factory.mktemp("edge")))


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_staged_row_counts(spark, raw_dir):
    m = analytics.models(spark, raw_dir)
    assert [m.stg_orders.count(), m.stg_order_items.count(), m.stg_customers.count(), m.stg_products.count()] == [6, 7, 2, 2]


def test_fact_and_kpis(spark, raw_dir):
    fact = analytics.models(spark, raw_dir).fact
    assert fact.count() == 6
    k = analytics.kpis(spark, raw_dir).first()
    assert k.order_count == 5
    assert k.total_revenue == pytest.approx(135.75)
    assert k.avg_delivery_days == pytest.approx(3.0)
    per_order = analytics.avg_delivery_days_per_order(spark, raw_dir).first()
    assert per_order.avg_delivery_days == pytest.approx(11 / 3)


def test_delivery_days_count_midnights(spark, raw_dir):
    days = _map(analytics.stg_orders(spark, raw_dir), "order_id", "delivery_days")
    assert days == {"o1": 1, "o2": 10, "o3": None, "o4": 0, "o5": None, "o6": None}


def test_orphans_count_fact_rows_and_null_keys(spark, raw_dir):
    v = analytics.star_verification(spark, raw_dir).first()
    assert (v.fact_orders_count, v.orphaned_customers, v.orphaned_products) == (6, 2, 1)
    assert analytics.orphan_customer_rows(spark, raw_dir).count() == 2


def test_spend_range_is_inclusive(spark, raw_dir):
    spend = _map(analytics.customer_spend(spark, raw_dir), "customer_id", "total_spend")
    assert spend == {"c1": pytest.approx(25.5), None: pytest.approx(3.0)}
    assert analytics.customer_spend(spark, raw_dir, "2030-01-01", "2030-01-31").count() == 0


def test_breakdowns(spark, raw_dir):
    monthly = {(r.year, r.month): r.revenue for r in analytics.monthly_revenue(spark, raw_dir).collect()}
    assert monthly == {(2017, 5): 100.0, (2017, 6): 28.5, (2017, 7): 7.25}
    cats = _map(analytics.top_categories(spark, raw_dir), "product_category_name", "revenue")
    assert cats == {None: 100.0, "toys": 23.0, "unknown": 12.75}
    ranks = _map(analytics.top_categories(spark, raw_dir), "rank", "product_category_name")
    assert ranks == {1: None, 2: "toys", 3: "unknown"}
    states = _map(analytics.revenue_by_state(spark, raw_dir), "customer_state", "revenue")
    assert states == {None: 103.0, "AA": 25.5, "BB": 7.25}


def test_fan_out_counts_each_match(spark):
    # made-up rows: one customer id held by two dimension rows with different states
    fact = spark.createDataFrame(
        [("o1", "c1", "p1", 10.0, 2)], "order_id string, customer_id string, product_id string, price double, delivery_days int"
    )
    dim = spark.createDataFrame([("c1", "A"), ("c1", "B")], "customer_id string, customer_state string")
    states = _map(reports.revenue_by_state(fact, dim), "customer_state", "revenue")
    assert states == {"A": 10.0, "B": 10.0}
    days = reports.delivery_days_by_state(fact, dim).collect()
    assert sorted((r.customer_state, r.avg_delivery_days, r.delivered_rows) for r in days) == [("A", 2.0, 1), ("B", 2.0, 1)]


def test_ranking_ties_break_on_name_null_last(spark):
    fact = spark.createDataFrame(
        [("o", "p1", 5.0), ("o", "p2", 5.0), ("o", "p3", 5.0), ("o", "p4", None)],
        "order_id string, product_id string, price double",
    )
    dim = spark.createDataFrame([("p1", "b"), ("p2", "a"), ("p4", "z")], "product_id string, product_category_name string")
    got = [(r.rank, r.product_category_name, r.revenue) for r in reports.top_categories(fact, dim, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 5.0), (2, "b", 5.0), (3, None, 5.0)]


def test_month_label_is_null_for_null_month(spark):
    from pyspark.sql import functions as F

    from retail_marts.functions.dates import month_label

    df = spark.createDataFrame([(2017, 6), (None, None)], "y int, m int")
    assert sorted(r.l or "" for r in df.select(month_label(F.col("y"), F.col("m")).alias("l")).collect()) == ["", "2017-06"]


def test_null_keys_spread_and_never_match(spark):
    from pyspark.sql import functions as F

    from retail_marts.functions.keys import SPREAD, spread_null_key
    from retail_marts.operators import star

    # made-up fact rows: 2000 with a NULL product, one with a real product
    fact = spark.range(2000).select(
        F.col("id").cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit("s").alias("seller_id"),
        F.col("id").cast("double").alias("price"),
    ).unionByName(spark.createDataFrame([("x", "p1", "s", 1.0)], "order_id string, product_id string, seller_id string, price double"))
    keys = fact.select(spread_null_key("product_id", "order_id", "seller_id", "price").alias("k"))
    spread = keys.where(F.col("k") != "p1").select("k").distinct().count()
    assert 0.8 * SPREAD < spread <= SPREAD
    dim = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    assert star.orphans(fact, dim, "product_id").count() == 2000


def test_payment_reconciliation_statuses(spark):
    from retail_marts.operators import reports

    # made-up orders: exact (its order row repeated), over, under, unpaid, payment without amount,
    # payment without items, item without a price, items of no order
    orders = spark.createDataFrame([(x,) for x in "aabcdefg"], "order_id string")
    items = spark.createDataFrame(
        [("a", 10.0, 1.0), ("a", 5.0, 0.0), ("b", 10.0, 0.0), ("c", 10.0, 0.0), ("d", 3.0, 0.0), ("e", 1.0, 1.0), ("g", None, 1.0), ("h", 1.0, 1.0)],
        "order_id string, price double, freight_value double",
    )
    payments = spark.createDataFrame(
        [("a", 16.0), ("b", 12.5), ("c", 9.99), ("e", None), ("f", 4.0), ("g", 4.0)], "order_id string, payment_value double"
    )
    got = {r.order_id: (r.status, r.difference) for r in reports.payment_reconciliation(orders, items, payments).collect()}
    assert got == {
        "a": ("matched", 0.0),
        "b": ("overpaid", 2.5),
        "c": ("underpaid", pytest.approx(-0.01)),
        "d": ("unpaid", None),
        "e": ("unknown", None),
        "f": ("no_items", None),
        "g": ("unknown", None),
    }


def test_reports_count_repeated_rows_once(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    from retail_marts.operators import reports

    # made-up rows: one order stored twice, one customer spelled two ways, one without a person
    day = lambda n: datetime(2017, 6, n)
    orders = spark.createDataFrame(
        [("o1", "c1", day(1), day(9), day(5))] * 2 + [("o2", "c2", day(2), day(3), day(5)), ("o3", "c2", day(3), None, day(5))],
        "order_id string, customer_id string, purchase_ts timestamp, delivered_ts timestamp, estimated_delivery_ts timestamp",
    )
    customers = spark.createDataFrame(
        [("c1", "p1", "town", "SP"), ("c1", "p1", "TOWN", "SP"), ("c2", None, "x", "RJ")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    )
    late = {r.customer_state: (r.delivered_orders, r.late_orders) for r in reports.late_delivery_rate_by_state(orders, customers).collect()}
    assert late == {"SP": (1, 1), "RJ": (1, 0)}
    assert [(r.new_customers, r.repeat_customers) for r in reports.repeat_customer_share(orders, customers).collect()] == [(1, 0)]
    payments = spark.createDataFrame([("o1", "card", 5.0), ("o9", "card", 1.0)], "order_id string, payment_type string, payment_value double")
    paid = {r.customer_state: (r.payment_rows, r.total_value) for r in reports.payment_type_by_state(payments, orders, customers).collect()}
    assert paid == {"SP": (1, 5.0), None: (1, 1.0)}
    raw = orders.select("order_id", F.col("delivered_ts").alias("order_delivered_carrier_date"))
    items = spark.createDataFrame([("o1", "s", day(5)), ("o2", "s", day(5))], "order_id string, seller_id string, shipping_limit_date timestamp")
    assert [tuple(r)[:3] for r in reports.seller_handover(raw, items).collect()] == [("s", 2, 1)]


def test_large_amounts_are_summed(spark):
    from retail_marts.functions.money import money_sum, to_amount

    # made-up amounts
    amounts = spark.createDataFrame([(1e12,), (2e12,), (0.01,)], "price double")
    assert amounts.agg(to_amount(money_sum("price"))).first()[0] == pytest.approx(3e12 + 0.01)
