"""The daily run: load what was delivered, refresh the marts and report how monthly revenue changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators import reports
from retail_marts.operators.quality import QualityGateError
from retail_marts.plans import incremental, warehouse_jobs
from retail_marts.sources.scratch import shared_root
from retail_marts.sources.warehouse import MARTS, Warehouse

REPORT = "delivery_report"


def month_totals(fact: DataFrame) -> DataFrame:
    """Fact rows and revenue per calendar month of the order date; NULL dates are one month."""
    day = F.col("order_date")
    counts = fact.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    revenue = reports.monthly_revenue(fact).withColumnsRenamed({"year": "y", "month": "m"})
    return counts.join(revenue, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))).select("year", "month", "n", "revenue")


def run(wh: Warehouse, stage_root: str) -> DataFrame:
    """Load the stage's new files onto the raw tables, refresh, and store and return the change of each month.

    Loaded files are recorded under the warehouse's root, so a run repeated
    after a stop loads nothing twice. Failed gates raise ``QualityGateError``
    once the marts are replaced and the report is stored.
    """
    shared_root(wh.spark)
    before = month_totals(wh.mart("fact_orders")).checkpoint()
    incremental.load_new_files(wh.spark, stage_root, f"{wh.root}/deliveries", warehouse=wh)
    failed = None
    try:
        warehouse_jobs.refresh(wh)
    except QualityGateError as failure:
        failed = failure
    after = month_totals(wh.mart("fact_orders"))
    sides = [
        side.select("year", "month", *(F.when(F.lit(name == of), F.col(c)).alias(f"{c}_{of}") for of in ("before", "after") for c in ("n", "revenue")))
        for name, side in (("before", before), ("after", after))
    ]
    rows = {of: F.coalesce(F.max(f"n_{of}"), F.lit(0).cast("bigint")).alias(f"rows_{of}") for of in ("before", "after")}
    revenue = {of: F.max(f"revenue_{of}").alias(f"revenue_{of}") for of in ("before", "after")}
    changes = sides[0].unionByName(sides[1]).groupBy("year", "month").agg(rows["before"], revenue["before"], rows["after"], revenue["after"])
    wh.replace_table(MARTS, REPORT, changes)
    if failed:
        raise failed
    return wh.mart(REPORT)
