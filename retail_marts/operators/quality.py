"""Data-quality gates over the star schema.

A gate is a one-row DataFrame ``(check_name, observed, passed)``. Building it
never raises; ``enforce`` brings only the gate rows to the driver and raises
one ``QualityGateError`` naming every failed gate with its count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.star import orphans

GATE_COLUMNS = ("check_name", "observed", "passed")


@dataclass(frozen=True)
class GateResult:
    check_name: str
    observed: int
    passed: bool


class QualityGateError(ValueError):
    """Raised when a gate fails; carries every gate result of the run."""

    def __init__(self, failed: list[GateResult], results: list[GateResult]):
        self.failed = failed
        self.results = results
        listed = "; ".join(_failure_text(g) for g in failed)
        super().__init__(f"{len(failed)} quality gate(s) failed: {listed}")


def _failure_text(gate: GateResult) -> str:
    if gate.check_name == "row_count":
        return f"row_count: fact_orders has {gate.observed} rows"
    return f"{gate.check_name}: {gate.observed} fact_orders rows"


def _gate(check_name: str, observed: F.Column, passes) -> list[F.Column]:
    value = observed.cast("bigint")
    return [F.lit(check_name).alias("check_name"), value.alias("observed"), passes(value).alias("passed")]


def row_count_gate(fact: DataFrame) -> DataFrame:
    """Fails when the fact is empty."""
    return fact.agg(*_gate("row_count", F.count(F.lit(1)), lambda n: n > 0))


def reference_gate(fact: DataFrame, dim: DataFrame, key: str, check_name: str) -> DataFrame:
    """Counts fact rows whose ``key`` is NULL or missing from ``dim``; fails above 0."""
    return orphans(fact, dim, key).agg(*_gate(check_name, F.count(F.lit(1)), lambda n: n == 0))


def orphaned_customers_gate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return reference_gate(fact, dim_customer, "customer_id", "orphaned_customers")


def orphaned_products_gate(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return reference_gate(fact, dim_product, "product_id", "orphaned_products")


def calendar_coverage_gate(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Counts fact rows whose order date is NULL or outside the calendar (reported, not enforced)."""
    days = F.broadcast(dim_date.select(F.col("date_day").alias("order_date")))
    missing = fact.select("order_date").join(days, "order_date", "left_anti")
    return missing.agg(*_gate("calendar_coverage", F.count(F.lit(1)), lambda n: n == 0))


def duplicate_key_gate(dim: DataFrame, key: str, check_name: str) -> DataFrame:
    """Counts key values held by more than one dimension row (they fan out star joins)."""
    shared = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    return shared.agg(*_gate(check_name, F.count(F.lit(1)), lambda n: n == 0))


def collect_gates(gates: DataFrame) -> list[GateResult]:
    """The (few) gate rows as Python values."""
    return [GateResult(r.check_name, int(r.observed), bool(r.passed)) for r in gates.collect()]


def enforce(results: list[GateResult]) -> list[GateResult]:
    """Raise one error listing every failed gate; return the results otherwise."""
    failed = [g for g in results if not g.passed]
    if failed:
        raise QualityGateError(failed, results)
    return results


def gate_frame(spark, results: list[GateResult]) -> DataFrame:
    """Gate results back as a DataFrame (a handful of rows)."""
    return spark.createDataFrame(
        [(g.check_name, g.observed, g.passed) for g in results],
        "check_name string, observed bigint, passed boolean",
    )


def run_gates(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> list[GateResult]:
    """The refresh's gates in order: row count first, then both orphan gates.

    When the fact is empty the orphan gates are not run. Otherwise both are
    evaluated before anything is raised, so one error lists every failure.
    """
    results = collect_gates(row_count_gate(fact))
    if results[0].passed:
        both = orphaned_customers_gate(fact, dim_customer).unionByName(
            orphaned_products_gate(fact, dim_product)
        )
        by_name = {g.check_name: g for g in collect_gates(both)}
        results += [by_name["orphaned_customers"], by_name["orphaned_products"]]
    return enforce(results)


#: Every reference from a raw table to another: child, its key column, parent.
REFERENCES = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("payments", "order_id", "orders"),
)


def reference_audit(child: DataFrame, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """One row on a reference: child rows, those with a NULL key or without a parent, and parents without a child.

    Both tables' keys are counted before they meet in one shuffle, so neither
    a frequent key nor NULLs fill a task.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    keys = child.select(F.col(key).alias("k"), one.alias("held"), none.alias("known")).unionByName(
        parent.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), none.alias("held"), one.alias("known"))
    )
    per_key = keys.groupBy("k").agg(F.sum("held").alias("held"), F.max("known").alias("known"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("held"))), none)

    orphan = F.col("k").isNotNull() & (F.col("known") == 0)
    return per_key.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("held"), none).alias("child_rows"),
        total(F.col("k").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"),
        F.count_if((F.col("known") == 1) & (F.col("held") == 0)).alias("unused_parents"),
    )
