"""Physical plans: pushed filters, pruned columns, join types, no Python or pairwise steps."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from retail_marts.operators import reports, star
from retail_marts.plans import analytics
from retail_marts.plans import warehouse_jobs as W
from retail_marts.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "customer_spend",
    "customer_spend_by_person",
    "monthly_revenue",
    "revenue_by_state",
    "kpis",
    "avg_delivery_days_per_order",
    "top_categories",
    "monthly_kpis",
    "revenue_by_state_month",
    "delivery_days_by_state",
    "top_categories_by_month",
    "quarterly_revenue",
    "revenue_by_weekday",
    "seller_revenue",
    "payment_totals_by_type",
    "star_join",
    "orphan_customer_rows",
    "star_verification",
    "staging_drop_report",
    "dq_calendar_coverage",
    "dq_duplicate_dimension_keys",
    "approx_monthly_orders",
    "payment_reconciliation",
    "late_delivery_rate_by_state",
    "repeat_customer_share",
    "seller_state_revenue",
    "freight_share_by_category",
    "payment_type_by_state",
    "seller_handover",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_the_jvm_without_pairwise_joins(spark, sf001, name):
    plan = _plan(getattr(analytics, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_spend_range_reaches_the_raw_scan(spark, sf001):
    plan = _plan(analytics.customer_spend(spark, sf001))
    orders_scan = plan[plan.index("raw_orders.parquet") :]
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), IsNotNull(order_id), GreaterThanOrEqual(order_purchase_time" in orders_scan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp:timestamp_ntz>" in orders_scan
    assert "ReadSchema: struct<order_id:string,price:double>" in plan


def test_spend_range_reaches_the_stored_fact_scan(spark, scratch, sf001):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    W.attach_raw(wh, sf001)
    W.publish_views(wh)
    W.build_marts(wh, ("fact_orders",))
    plan = _plan(reports.customer_spend(wh.mart("fact_orders")))
    assert "GreaterThanOrEqual(order_date,2017-06-01)" in plan
    assert "ReadSchema: struct<customer_id:string,order_date:date,price:double>" in plan


def test_orphans_plan_as_anti_join(spark, sf001):
    m = analytics.models(spark, sf001)
    assert "LeftAnti" in _plan(star.orphans(m.fact, m.dim_customer, "customer_id"))


def test_hot_seller_is_spread_before_the_distinct_count(spark, sf001):
    plan = _plan(analytics.seller_revenue(spark, sf001))
    assert re.search(r"hashpartitioning\(seller_id#\d+, order_id#\d+", plan)


def test_dimension_reports_aggregate_before_the_join(spark, sf001):
    plan = _plan(analytics.top_categories(spark, sf001))
    join_at = plan.index("LeftOuter")
    assert "HashAggregate(keys=[product_id" in plan[join_at:]
    assert "TakeOrderedAndProject" in plan


def test_stored_fact_files_are_sorted_by_date(spark, scratch, sf001):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    W.attach_raw(wh, sf001)
    W.publish_views(wh)
    W.build_marts(wh, ("fact_orders",))
    stored = spark.read.parquet(wh.mart("fact_orders").inputFiles()[0])
    dates = [r.order_date for r in stored.select("order_date").collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    assert wh.mart("fact_orders").count() == analytics.models(spark, sf001).fact.count()
