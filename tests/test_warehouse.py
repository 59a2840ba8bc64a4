"""Warehouse behaviour: atomic replacement, live views, gates, refresh and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import marts, quality
from retail_marts.operators.quality import QualityGateError
from retail_marts.plans import analytics
from retail_marts.plans import warehouse_jobs as W
from retail_marts.sources.warehouse import MARTS, RAW, Warehouse
from tests.edge_data import write_raw_folder


@pytest.fixture()
def wh(spark, scratch):
    import uuid

    w = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    w.create_namespaces()
    return w


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw_folder(spark, str(tmp_path_factory.mktemp("edge")))


def test_failed_write_keeps_old_table(spark, wh):
    wh.replace_table(MARTS, "t", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace_table(MARTS, "t", broken)
    assert sorted(r.id for r in wh.mart("t").collect()) == [0, 1, 2]


def test_replace_changes_rows_and_schema(spark, wh):
    wh.replace_table(MARTS, "t", spark.range(3))
    wh.replace_table(MARTS, "t", spark.range(5))
    assert wh.mart("t").count() == 5
    wh.replace_table(MARTS, "t", spark.range(2).select(F.col("id").cast("string").alias("s")))
    assert wh.mart("t").columns == ["s"]


def test_views_follow_raw_changes(spark, wh, raw_dir, scratch):
    W.attach_raw(wh, raw_dir)
    W.publish_views(wh)
    assert wh.staging("stg_orders").count() == 6
    extra = os.path.join(scratch, "more_orders")
    wh.raw("orders").limit(2).write.parquet(extra)
    wh.register(RAW, "orders", extra, wh.raw("orders").schema)
    assert wh.staging("stg_orders").count() == 2


def test_gates_raise_once_listing_all_failures(spark, raw_dir):
    m = analytics.models(spark, raw_dir)
    with pytest.raises(QualityGateError) as err:
        quality.run_gates(m.fact, m.dim_customer, m.dim_product)
    failed = {g.check_name: g.observed for g in err.value.failed}
    assert failed == {"orphaned_customers": 2, "orphaned_products": 1}
    assert "orphaned_customers" in str(err.value) and "orphaned_products" in str(err.value)


def test_each_failing_gate_raises_by_itself_after_its_row_is_stored(spark, wh, raw_dir):
    m = analytics.models(spark, raw_dir)
    failing = {
        ("row_count", 0): quality.row_count_gate(m.fact.limit(0)),
        ("orphaned_customers", 2): quality.orphaned_customers_gate(m.fact, m.dim_customer),
        ("orphaned_products", 1): quality.orphaned_products_gate(m.fact, m.dim_product),
    }
    for expected, gate in failing.items():
        with pytest.raises(QualityGateError):
            W._store_then_enforce(wh, gate)
        assert [(r.check_name, r.observed) for r in wh.mart(W.GATE_RESULTS).collect()] == [expected]


def test_empty_fact_skips_orphan_gates(spark, raw_dir):
    m = analytics.models(spark, raw_dir)
    with pytest.raises(QualityGateError) as err:
        quality.run_gates(m.fact.limit(0), m.dim_customer, m.dim_product)
    assert [g.check_name for g in err.value.results] == ["row_count"]
    assert "0 rows" in str(err.value)


def test_refresh_is_idempotent_and_leaves_raw_untouched(spark, wh, raw_dir):
    W.attach_raw(wh, raw_dir)
    W.build_dim_date(wh)
    dates_before = wh.mart("dim_date").inputFiles()
    with pytest.raises(QualityGateError):
        W.refresh(wh)
    first = {n: sorted(map(tuple, wh.mart(n).collect()), key=str) for n in ("fact_orders", "dim_customer", "dim_product")}
    gates_first = sorted(map(tuple, wh.mart(W.GATE_RESULTS).collect()))
    with pytest.raises(QualityGateError):
        W.refresh(wh)
    second = {n: sorted(map(tuple, wh.mart(n).collect()), key=str) for n in first}
    assert first == second
    assert sorted(map(tuple, wh.mart(W.GATE_RESULTS).collect())) == gates_first
    assert wh.mart("dim_date").inputFiles() == dates_before
    assert wh.raw("orders").count() == 7


@pytest.mark.parametrize("stop_after", ["view stg_customers", "write marts", "publish dim_customer", "publish dim_product"])
def test_restart_converges_to_clean_run(spark, wh, raw_dir, stop_after):
    W.attach_raw(wh, raw_dir)
    W.build_dim_date(wh)
    W.Refresh(wh).run(stop_after=stop_after)
    with pytest.raises(QualityGateError):
        W.Refresh(wh).run()
    counts = {n: wh.mart(n).count() for n in ("fact_orders", "dim_customer", "dim_product")}
    assert counts == {"fact_orders": 6, "dim_customer": 2, "dim_product": 2}


def test_reset_drops_catalog_entries_only(spark, wh, raw_dir):
    W.attach_raw(wh, raw_dir)
    W.publish_views(wh)
    wh.reset()
    assert not wh.exists(RAW, "orders") and not wh.exists("staging", "stg_orders")
    assert os.path.exists(os.path.join(raw_dir, "raw_orders.parquet"))


def test_vacuum_removes_only_own_unused_versions(spark, wh, raw_dir):
    W.attach_raw(wh, raw_dir)
    W.build_dim_date(wh)
    W.Refresh(wh).run(stop_after="write marts")
    leftover = [p for p in wh._made if "/fact_orders/" in p][-1]
    opened = wh.mart("dim_date")
    W.build_dim_date(wh)
    with pytest.raises(QualityGateError):
        W.refresh(wh)
    assert len([p for p in wh._made if "/fact_orders/" in p]) == 2  # a failed gate doesn't build the marts again
    assert opened.count() > 0  # a version that was replaced can still be read
    wh.vacuum()
    assert not os.path.exists(leftover)
    for name in ("fact_orders", "dim_customer", "dim_product", "dim_date"):
        assert wh.mart(name).count() > 0
    assert os.path.exists(os.path.join(raw_dir, "raw_orders.parquet"))
    folders = os.listdir(os.path.join(wh.root, wh.namespace(MARTS), "fact_orders"))
    assert len(folders) == 1


def test_reports_over_stored_marts_equal_reports_over_raw(spark, wh, raw_dir):
    from retail_marts.operators import reports
    from retail_marts.plans.models import StoredModels

    W.attach_raw(wh, raw_dir)
    W.publish_views(wh)
    W.build_dim_date(wh)
    W.build_marts(wh)
    stored, lazy = StoredModels(wh), analytics.models(spark, raw_dir)
    for m in (stored, lazy):
        m.result = sorted(map(tuple, reports.top_categories_by_month(m.fact, m.dim_product).collect()), key=str)
        m.quarters = sorted(map(tuple, reports.quarterly_revenue(m.fact, m.dim_date).collect()), key=str)
    assert stored.result == lazy.result and stored.quarters == lazy.quarters
    assert "fact_orders" in stored.fact.inputFiles()[0]
