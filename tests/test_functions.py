"""Column functions: strict field conversion, exact money sums, calendar attributes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType
from retail_marts.functions.money import money_sum, to_amount
from retail_marts.operators.marts import dim_date

CASES = [
    (LongType(), "7", True, 7),
    (LongType(), "+4", True, 4),
    (LongType(), "-3", True, -3),
    (LongType(), "1.5", False, None),
    (LongType(), " 7", False, None),
    (LongType(), "99999999999999999999", False, None),
    (DoubleType(), "12", True, 12.0),
    (DoubleType(), "12.", True, 12.0),
    (DoubleType(), "-.5", True, -0.5),
    (DoubleType(), "n/a", False, None),
    (DoubleType(), "1e3", False, None),
    (DoubleType(), "12d", False, None),
    (DoubleType(), "NaN", False, None),
    (TimestampNTZType(), "2017-06-01 10:00:00", True, dt.datetime(2017, 6, 1, 10)),
    (TimestampNTZType(), "2017-06-01", True, dt.datetime(2017, 6, 1)),
    (TimestampNTZType(), "2017-02-30 10:00:00", False, None),
    (TimestampNTZType(), "2017-06-01T10:00:00", False, None),
    (TimestampNTZType(), "31/12/2017 25:61", False, None),
    (TimestampNTZType(), "2017-06-01 24:00:00", False, None),
    (StringType(), " keep spaces ", True, " keep spaces "),
    (LongType(), "", True, None),
    (LongType(), None, True, None),
]


def test_money_sum_is_exact_and_order_free(spark):
    # made-up prices whose double sum depends on the order of addition
    prices = [0.1] * 10 + [1e9, -1e9, 0.7, None]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    totals = {df.repartition(n).agg(to_amount(money_sum("price"))).first()[0] for n in (1, 3, 7)}
    assert totals == {1.7}
    assert df.where("price IS NULL").agg(to_amount(money_sum("price"))).first()[0] is None


def test_calendar_attributes(spark):
    days = {r.date_day: r for r in dim_date(spark).collect()}
    assert len(days) == 2000
    assert min(days) == dt.date(2016, 1, 1) and max(days) == dt.date(2021, 6, 22)
    first = days[dt.date(2016, 1, 1)]
    assert (first.year, first.month, first.day, first.day_name, first.month_name, first.quarter) == (2016, 1, 1, "Fri", "Jan", 1)
