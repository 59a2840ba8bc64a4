"""Exact money arithmetic.

Amounts are stored as doubles, but a double sum depends on the order in which
partial sums meet, so the same query could give different last digits on a
different number of partitions. Sums therefore run over decimals, which are
exact for amounts with up to six decimal places (prices are in cents), and are
cast back to double only at the end. Exact partial sums also make it safe to
pre-aggregate before a join: the result does not change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accumulator type: 22 integer digits and six decimals per value.
MONEY = "decimal(28,6)"


def money(col: Column | str) -> Column:
    """An amount as an exact decimal."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of an amount column, still decimal; NULLs ignored, all-NULL gives NULL."""
    return F.sum(money(col))


def partial_sum(col: Column | str) -> Column:
    """Sum of already exact partial sums (decimal in, decimal out)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col)


def to_amount(col: Column | str) -> Column:
    """Back from an exact sum to the double the reports return."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double")
