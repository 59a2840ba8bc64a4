"""Tables that grow by deliveries, and the daily run; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from retail_marts.operators.quality import QualityGateError
from retail_marts.plans import delivery, warehouse_jobs
from retail_marts.sources.warehouse import RAW
from tests.compare import assert_same_rows
from tests.edge_data import raw_tables


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture()
def wh(spark):
    found = warehouse_jobs.open_warehouse(spark, "deliveries")
    for name, frame in raw_tables(spark).items():
        found.replace_table(RAW, name, frame)
    warehouse_jobs.publish_views(found)
    warehouse_jobs.build_marts(found)
    return found


def test_a_part_is_added_once_and_old_rows_stay(spark, wh, scratch):
    before, schema = rows(wh.raw("orders")), wh.raw("orders").schema
    wh.raw("orders").limit(2).write.parquet(f"{scratch}/more")
    added = rows(spark.read.schema(schema).parquet(f"{scratch}/more"))
    for _ in range(2):
        wh.append(RAW, "orders", "one", f"{scratch}/more", schema)
        assert_same_rows(rows(wh.raw("orders")), before + added)
    assert wh.has_part(RAW, "orders", "one") and not wh.has_part(RAW, "orders", "two")
    assert wh.vacuum() == [] and len(rows(wh.raw("orders"))) == len(before) + 2
    wh.replace_table(RAW, "orders", spark.createDataFrame(before, schema))
    assert_same_rows(rows(wh.raw("orders")), before)


def test_a_table_stopped_while_it_is_described_anew_is_finished(spark, wh, scratch):
    before, schema = rows(wh.raw("orders")), wh.raw("orders").schema
    wh.raw("orders").limit(1).write.parquet(f"{scratch}/more")
    wh.append(RAW, "orders", "one", f"{scratch}/more", schema)
    spark.sql(f"ALTER TABLE {wh.qualified(RAW, 'orders')} RENAME TO {wh.qualified(RAW, 'orders_in_parts')}")
    wh.append(RAW, "orders", "one", f"{scratch}/more", schema)
    assert len(rows(wh.raw("orders"))) == len(before) + 1


def run(wh, stage):
    try:
        delivery.run(wh, stage)
    except QualityGateError:
        pass  # the made-up orders have customers that no table knows
    return {(r.year, r.month): tuple(r)[2:] for r in wh.mart(delivery.REPORT).collect()}
