"""Clustering, clustering health, result reuse and approximate counts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import approx, layout
from retail_marts.plans import analytics
from retail_marts.plans import warehouse_jobs as W
from retail_marts.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


@pytest.fixture()
def built(spark, scratch, sf001):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    W.attach_raw(wh, sf001)
    W.publish_views(wh)
    W.build_marts(wh)
    return wh


def test_clustering_keeps_rows_and_splits_dates(spark, built):
    before = [tuple(r) for r in built.mart("fact_orders").collect()]
    W.cluster_fact(built, files=5)
    after = built.mart("fact_orders")
    assert_same_rows([tuple(r) for r in after.collect()], before)
    ranges = layout.file_ranges(after, "order_date").collect()
    assert len(ranges) <= 5
    spans = sorted((r.lo, r.hi) for r in ranges if r.lo is not None)
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    per_file = after.groupBy(F.col("_metadata.file_path")).agg(
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("nulls")
    )
    assert per_file.where("nulls > 0").count() <= 1


def _brute_force_info(ranges):
    ranged = [(lo, hi) for lo, hi in ranges if lo is not None]
    overlaps = [sum(1 for j, (l2, h2) in enumerate(ranged) if j != i and l2 <= hi and h2 >= lo) for i, (lo, hi) in enumerate(ranged)]
    depth = [sum(1 for l2, h2 in ranged if l2 <= lo <= h2) for lo, _ in ranged]
    n = len(ranged)
    return (
        len(ranges),
        sum(1 for lo, hi in ranged if lo == hi),
        sum(overlaps) / n if n else None,
        sum(depth) / n if n else None,
        max(depth) if n else None,
    )


@pytest.mark.parametrize("files", [1, 3, 8])
def test_clustering_info_matches_pairwise_count(spark, built, files):
    table = built.mart("fact_orders") if files == 1 else layout.cluster_by(built.mart("fact_orders"), "order_date", files)
    location = os.path.join(built.root, f"layout-{files}")
    # an unclustered copy as well: random files overlap heavily
    table.repartition(files).write.parquet(location)
    stored = spark.read.parquet(location)
    ranges = [(r.lo, r.hi) for r in layout.file_ranges(stored, "order_date").collect()]
    got = tuple(layout.clustering_info(stored, "order_date").first())
    assert got == pytest.approx(_brute_force_info(ranges))


def test_clustered_spend_equals_plain_spend(spark, built):
    plain = [tuple(r) for r in analytics.reports.customer_spend(built.mart("fact_orders")).collect()]
    W.cluster_fact(built, files=8)
    files = layout.matching_files(built.mart("fact_orders_file_ranges"), "2017-06-01", "2017-06-30")
    assert 1 <= len(files) < 8
    assert_same_rows([tuple(r) for r in W.spend_from_clustered(built, "2017-06-01", "2017-06-30").collect()], plain)


def test_reuse_serves_repeats_from_kept_result(spark, sf001):
    first = analytics.customer_spend(spark, sf001)
    with layout.reuse(first, True) as kept:
        kept.count()
        repeat = analytics.customer_spend(spark, sf001)
        assert "InMemoryTableScan" in repeat._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, repeat.collect()), key=str)
    again = analytics.customer_spend(spark, sf001)
    assert "InMemoryTableScan" not in again._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, again.collect()), key=str) == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_two_percent(spark, data_root, folder):
    fact = analytics.models(spark, os.path.join(data_root, folder)).fact
    est = approx.approx_order_count(fact).first().order_count_estimate
    exact = fact.select("order_id").distinct().count()
    assert abs(est - exact) <= 0.02 * exact
    exact_monthly = fact.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c")
    )
    est_monthly = approx.approx_monthly_orders(fact)
    same_month = est_monthly["year"].eqNullSafe(exact_monthly["y"]) & est_monthly["month"].eqNullSafe(exact_monthly["m"])
    monthly = est_monthly.join(exact_monthly, same_month, "full").collect()
    assert len(monthly) == exact_monthly.count()
    for r in monthly:
        assert abs(r.orders_estimate - r.o) <= 0.02 * r.o
        assert abs(r.customers_estimate - r.c) <= 0.02 * r.c
    assert approx.approx_order_count(fact.limit(0)).first().order_count_estimate == 0


def test_estimated_spending_customers_against_exact_values(spark, sf001):
    june = analytics.models(spark, sf001).fact.where("order_date BETWEEN DATE'2017-06-01' AND DATE'2017-06-30'")
    prices = june.select("customer_id", "price").collect()
    customers = {r.customer_id for r in prices if r.customer_id is not None}
    got = analytics.approx_spend_customers(spark, sf001).first()
    assert customers and abs(got.customers_estimate - len(customers)) <= 0.02 * len(customers)
    assert got.total_spend == pytest.approx(sum(r.price for r in prices if r.price is not None), abs=0.005)


def test_clustering_info_by_a_given_unit(spark):
    # made-up layout: units a and b overlap on day 2, c stands alone, d has only NULL keys
    rows = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 9), ("c", 9), ("d", None)]
    df = spark.createDataFrame(rows, "u string, k int")
    got = layout.clustering_info(df, "k", unit="u").first()
    assert tuple(got) == pytest.approx(_brute_force_info([(1, 2), (2, 3), (9, 9), (None, None)]))
    assert got.total_files == 4 and got.constant_files == 1 and got.max_depth == 2


def test_running_totals_match_a_plain_cumulative_sum(spark):
    import random

    # made-up values with many ties in size, unique order keys
    rng = random.Random(7)
    rows = [(i * 3 + 1, rng.randint(0, 5), rng.randint(0, 2)) for i in range(500)]
    df = spark.createDataFrame(rows, "v long, a long, b long")
    got = {r.v: (r.a_upto, r.b_upto) for r in layout.running_totals(df, "v", ["a", "b"], parts=7).collect()}
    run_a = run_b = 0
    for v, a, b in sorted(rows):
        run_a, run_b = run_a + a, run_b + b
        assert got[v] == (run_a, run_b)
