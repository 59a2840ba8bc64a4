"""Streaming ingest, the streaming fact and the live monthly trend against batch results."""

from __future__ import annotations

import os
import uuid

from retail_marts.operators import reports
from retail_marts.plans import analytics
from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming import monthly_stream
from tests.compare import assert_same_rows


def test_live_monthly_revenue_equals_batch(spark, scratch, sf001):
    fact = analytics.models(spark, sf001).fact
    source = os.path.join(scratch, "fact")
    fact.repartition(6).write.parquet(source)
    result = monthly_stream.run_to_completion(spark, source, os.path.join(scratch, "live"))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in reports.monthly_revenue(fact).collect()])


def test_live_monthly_revenue_restarts_and_counts_late_rows(spark, scratch, sf001):
    fact = analytics.models(spark, sf001).fact
    source = os.path.join(scratch, "fact")
    recent = fact.where("order_date >= '2017-09-01'")
    older = fact.where("order_date < '2017-09-01' OR order_date IS NULL")
    recent.repartition(3).write.parquet(source)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    progress = os.path.join(scratch, "progress")
    monthly_stream.start(wh, source, progress, files_per_batch=1).awaitTermination()
    first = wh.mart(monthly_stream.RESULT_TABLE).count()
    # rows of old months land late, after the first run stopped
    older.repartition(3).write.mode("append").parquet(source)
    monthly_stream.start(wh, source, progress, files_per_batch=1).awaitTermination()
    result = wh.mart(monthly_stream.RESULT_TABLE)
    assert result.count() > first
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in reports.monthly_revenue(fact).collect()])


def test_live_trend_keeps_at_most_two_versions(spark, scratch, sf001):
    fact = analytics.models(spark, sf001).fact
    source = os.path.join(scratch, "fact")
    fact.repartition(5).write.parquet(source)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{uuid.uuid4().hex[:8]}")
    wh.create_namespaces()
    monthly_stream.start(wh, source, os.path.join(scratch, "progress"), files_per_batch=1).awaitTermination()
    folder = os.path.join(wh.root, wh.namespace("marts"), monthly_stream.RESULT_TABLE)
    assert 1 <= len([f for f in os.listdir(folder) if f.startswith("v")]) <= 2
    assert_same_rows([tuple(r) for r in wh.mart(monthly_stream.RESULT_TABLE).collect()], [tuple(r) for r in reports.monthly_revenue(fact).collect()])
