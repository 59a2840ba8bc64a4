"""Date helpers: calendar attributes and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(day: Column) -> list[Column]:
    """Year, month, day of month, three-letter day and month names, quarter."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayname(day).alias("day_name"),
        F.monthname(day).alias("month_name"),
        F.quarter(day).alias("quarter"),
    ]


def month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a two-digit month; NULL when either part is NULL."""
    return F.when(year.isNotNull() & month.isNotNull(), F.format_string("%04d-%02d", year, month))
