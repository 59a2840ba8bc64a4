"""Money to come, orders on their way and late deliveries; rows built here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from retail_marts.operators import outlook
from retail_marts.plans import analytics, analytics_sql
from retail_marts.schemas import DATASETS
from tests.compare import assert_matches_sql

REPORTS = {
    "instalment_cash_flow": analytics_sql.INSTALMENT_CASH_FLOW_SQL,
    "order_backlog": analytics_sql.ORDER_BACKLOG_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, sf0001, odd, name):
    for folder in (sf0001, odd):
        assert_matches_sql(getattr(analytics, name)(spark, folder), folder, REPORTS[name])


def table(spark, name, rows):
    schema = DATASETS[name].schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_cents_that_dont_divide_come_first(spark):
    orders = table(spark, "orders", [{"order_id": "a", "order_purchase_timestamp": dt.datetime(2017, 12, 31, 23)}, {"order_id": "b"}])
    payments = [("a", 1, "card", 3, 100.0), ("a", 2, "card", 0, 0.01), ("a", 3, None, 100, -5.0), ("a", 4, "card", 2, None), ("b", 1, "card", 1, 1.0)]
    frame = spark.createDataFrame(payments, DATASETS["payments"].schema)
    found = {tuple(r) for r in outlook.instalment_cash_flow(frame, orders).collect()}
    assert found == {(2017, 12, "card", 2, 33.35), (2018, 1, "card", 1, 33.33), (2018, 2, "card", 1, 33.33), (2017, 12, None, 1, -5.0)}


def test_nothing_on_its_way(spark):
    assert outlook.order_backlog(table(spark, "orders", []), table(spark, "customers", [])).collect() == []


def test_late_orders_have_the_higher_risk(spark, sf001, scratch):
    found = analytics.late_delivery_risk(spark, sf001, model_path=f"file://{scratch}/model").collect()
    known = [r for r in found if r.was_late is not None]
    late, punctual = ([r.late_risk for r in known if r.was_late == x] for x in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert right >= 0.85 * len(late) * len(punctual)
    assert abs(sum(r.late_risk for r in known) / len(known) - len(late) / len(known)) <= 0.03
    assert len(PipelineModel.load(f"file://{scratch}/model").stages) == 2


def test_nothing_to_learn_lateness_from(spark, sf0001):
    found = analytics.late_delivery_risk(spark, sf0001, cutoff="2000-01-01")
    assert {r.late_risk for r in found.select("late_risk").distinct().collect()} == {0.5}
