"""The item ledger and customers' behaviour on small rows against plain Python; all values are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from retail_marts.operators import behaviour, layout, ledger
from retail_marts.plans import analytics_sql, warehouse_jobs
from tests.compare import assert_matches_sql


def test_item_ledger_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(warehouse_jobs.item_ledger(spark, folder), folder, analytics_sql.ITEM_LEDGER_SQL)


def test_one_row_counts_for_each_key(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None]), rng.choice(["x", "é", "Z", None]), rng.choice([1.5, -1.0, None])) for _ in range(300)]
    groups = {}
    for row in rows:
        if None not in row[:2]:
            groups.setdefault(row[:2], []).append(row)
    order = lambda row: (row.count(None), [(v is None, 0 if v is None else v) for v in row])
    frame = spark.createDataFrame(rows, "k string, n long, t string, v double").repartition(5)
    assert sorted(ledger.one_per_key(frame, "k", "n").collect(), key=repr) == sorted((min(g, key=order) for g in groups.values()), key=lambda r: repr(Row(k=r[0], n=r[1], t=r[2], v=r[3])))


def test_large_baskets_are_paired_in_parts(spark):
    rng = random.Random(2)
    rows = {("big", f"p{k}") for k in range(400)} | {(f"o{k}", f"p{rng.randint(0, 30)}") for k in range(200)}
    frame = spark.createDataFrame(sorted(rows), "o string, p string")
    pairs = behaviour.pairs_within(frame, "o", "p", part_size=50)
    held = {}
    for order, product in sorted(rows):
        held.setdefault(order, []).append(product)
    expected = sorted((o, a, b) for o, products in held.items() for a, b in itertools.combinations(products, 2))
    assert sorted(map(tuple, pairs.collect())) == expected
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be put together here
    try:
        tasks = pairs.withColumn("task", F.spark_partition_id()).where("o = 'big'").select("task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 3


def test_equal_values_get_equal_scores(spark):
    day = dt.date(2018, 1, 1)
    rows = [(f"u{k}", f"o{k}-{n}", day + dt.timedelta(days=k // 4), 2.5) for k in range(40) for n in range(k % 3 + 1)]
    rows += [("none", "o", None, 1.0), (None, "o", day, 1.0), ("free", "f", day, None)]
    found = behaviour.customer_rfm(spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_date date, price double")).collect()
    assert len(found) == 41
    for value, score, sign in (("recency_days", "recency_score", -1), ("order_count", "frequency_score", 1), ("total_spend", "spend_score", 1)):
        for r in found:
            assert r[score] == 1 + 5 * sum(sign * other[value] < sign * r[value] for other in found) // len(found)
    assert next(r for r in found if r.customer_unique_id == "free").total_spend == 0


def test_percentiles_and_time_zone(spark):
    rng, start = random.Random(1), dt.datetime(2017, 3, 11, 12)
    names = "order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date".split()
    rows = [(start, start + dt.timedelta(seconds=rng.randint(-90, 200_000)), None, start + dt.timedelta(days=rng.randint(1, 9))) for _ in range(98)]
    frame = spark.createDataFrame([*rows, (None, start, start, start)], ", ".join(f"{n} timestamp_ntz" for n in names))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks change within the stages
        found = {r.stage: r for r in behaviour.order_stage_durations(frame).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert set(found) == {"approval", "total"}
    for stage, column in (("approval", 1), ("total", 3)):
        lengths = sorted((r[column] - r[0]).total_seconds() / 3600 for r in rows)
        for p, value in ((0.5, found[stage].median_hours), (0.9, found[stage].p90_hours)):
            low, part = divmod(p * (len(lengths) - 1), 1)
            assert abs(lengths[int(low)] * (1 - part) + lengths[int(low) + 1] * part - value) < 1e-9


def test_a_busy_date_is_written_by_two_tasks(spark):
    frame = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 50 > 0, F.expr("date_add(date'2018-01-01', int(if(id % 3 = 0, 7, id % 20)))")).alias("d"))
    parts = layout.cluster_by(frame, "d", 8).withColumn("part", F.spark_partition_id())
    spread = {r.d: r.n for r in parts.groupBy("d").agg(F.count_distinct("part").alias("n")).collect()}
    assert spread[None] == 1 and max(spread.values()) == 2 == spread[dt.date(2018, 1, 8)]
    ranges = parts.where("d IS NOT NULL").groupBy("part").agg(F.min("d").alias("lo"), F.max("d").alias("hi")).orderBy("part").collect()
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))
