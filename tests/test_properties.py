"""Laws the reports obey, time-zone independence, and a fuzz of the CSV rules."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_marts.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_laws(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    total = analytics.kpis(spark, d).first()
    monthly = analytics.monthly_revenue(spark, d).agg(F.sum("revenue")).first()[0]
    assert math.isclose(monthly, total.total_revenue, rel_tol=1e-9)
    mk = analytics.monthly_kpis(spark, d).agg(F.sum("revenue"), F.sum("order_count")).first()
    assert math.isclose(mk[0], total.total_revenue, rel_tol=1e-9) and mk[1] >= total.order_count
    by_state = {r.customer_state: r.revenue for r in analytics.revenue_by_state(spark, d).collect()}
    summed = analytics.revenue_by_state_month(spark, d).groupBy("customer_state").agg(F.sum("revenue").alias("r")).collect()
    assert {r.customer_state: pytest.approx(r.r) for r in summed} == by_state
    quarterly = analytics.quarterly_revenue(spark, d).agg(F.sum("revenue")).first()[0]
    fact = analytics.models(spark, d).fact
    dropped = fact.where(~F.col("order_date").between("2016-01-01", "2021-06-22") | F.col("order_date").isNull())
    dropped_rev = dropped.agg(F.sum("price")).first()[0] or 0.0
    assert math.isclose(quarterly + dropped_rev, total.total_revenue, rel_tol=1e-9)
    drops = analytics.staging_drop_report(spark, d).collect()
    assert all(min(r.raw_rows, r.null_key_rows, r.merged_rows, r.staged_rows) >= 0 for r in drops)


def test_results_ignore_session_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, analytics.customer_spend(spark, sf001).collect()), key=str))
            results.append(sorted(map(tuple, analytics.monthly_revenue(spark, sf001).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[2] == results[4] and results[1] == results[3] == results[5]


# Made-up field values mixing good and bad text, numbers and timestamps.
FIELD = st.sampled_from(
    ["", '""', "a", '"a,b"', '"x ""y"""', " pad ", "7", "-3", "+4", "1.5", "2.", ".5", "n/a", "1e3",
     "2017-06-01", "2017-06-01 10:00:00", "2017-02-30", "31/12/2017 25:61", "12d", ";"]
)
LINE = st.lists(FIELD, min_size=3, max_size=7).map(",".join)
