"""Approximate distinct counts for dashboard cards.

HyperLogLog sketches (Apache DataSketches, built into Spark) merge map-side
like any partial aggregate, so an estimate costs one pass and a tiny shuffle
however many distinct keys there are, where the exact count must shuffle
every distinct key. With 2^16 registers the relative standard error is about
0.4%, so estimates stay well inside 2% of the exact count. The sketch is a
compact binary buffer; Spark's older HLL++ aggregate keeps its registers as
thousands of separate buffer fields, which is far slower at this precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import money_sum, to_amount
from retail_marts.operators.reports import JUNE_2017, in_date_range

# log2 of the number of sketch registers
LG_REGISTERS = 16


def distinct_sketch(col: str, lg_registers: int = LG_REGISTERS) -> F.Column:
    """A mergeable sketch of the distinct non-NULL values of a column."""
    return F.hll_sketch_agg(col, lg_registers)


def estimate_distinct(col: str, lg_registers: int = LG_REGISTERS) -> F.Column:
    """Estimated number of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_registers)).cast("double")


def approx_order_count(fact: DataFrame, lg_registers: int = LG_REGISTERS) -> DataFrame:
    return fact.agg(estimate_distinct("order_id", lg_registers).alias("order_count_estimate"))


def approx_monthly_orders(fact: DataFrame, lg_registers: int = LG_REGISTERS) -> DataFrame:
    return fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        estimate_distinct("order_id", lg_registers).alias("orders_estimate"),
        estimate_distinct("customer_id", lg_registers).alias("customers_estimate"),
    )


def approx_spend_customers(
    fact: DataFrame, start: str = JUNE_2017[0], end: str = JUNE_2017[1], lg_registers: int = LG_REGISTERS
) -> DataFrame:
    """Estimated spending customers in a date range, with their exact total spend."""
    return in_date_range(fact, start, end).agg(
        estimate_distinct("customer_id", lg_registers).alias("customers_estimate"),
        to_amount(money_sum("price")).alias("total_spend"),
    )
