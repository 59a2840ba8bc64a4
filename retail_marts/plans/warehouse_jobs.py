"""Jobs that store tables in a warehouse: build, refresh, gates, layout, reuse.

The library functions take a ``Warehouse``; the entry points at the end take
(spark, folder of raw tables), open a fresh warehouse under the session's
shared checkpoint folder, register the stored raw tables in its raw namespace
(read in place, never copied or changed) and return the stored result read
back from the catalog.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.dates import month_label
from retail_marts.operators import layout, ledger, marts, quality, reports
from retail_marts.operators.quality import GateResult, QualityGateError
from retail_marts.operators.staging import MODELS, StagingModel
from retail_marts.schemas import DATASETS
from retail_marts.sources.raw import raw_location
from retail_marts.sources.scratch import fresh_folder, path_part
from retail_marts.sources.warehouse import MARTS, RAW, STAGING, Warehouse

log = logging.getLogger(__name__)

GATE_RESULTS = "dq_results"

#: How long a replaced version of a mart can still be read.
KEEP_VERSIONS = timedelta(days=2)


# -- building blocks ---------------------------------------------------------------


def open_warehouse(spark: SparkSession, label: str = "warehouse", raw_buckets: int | None = None) -> Warehouse:
    """A new warehouse with its own namespaces under the shared checkpoint folder.

    ``raw_buckets`` buckets the raw orders and items it loads on order_id.
    """
    wh = Warehouse(spark, fresh_folder(spark, label), prefix=f"rm{uuid.uuid4().hex[:10]}", raw_buckets=raw_buckets)
    wh.create_namespaces()
    return wh


def attach_raw(wh: Warehouse, raw_dir: str) -> None:
    """Register a folder of stored raw tables as the raw namespace (read in place)."""
    for name, dataset in DATASETS.items():
        wh.register(RAW, name, raw_location(raw_dir, name), dataset.schema)


def publish_view(wh: Warehouse, model: StagingModel) -> DataFrame:
    return wh.replace_view(STAGING, model.name, model.view_sql(wh.qualified(RAW, model.source)))


def publish_views(wh: Warehouse) -> None:
    """Create or replace the five staging views over the raw tables."""
    for model in MODELS.values():
        publish_view(wh, model)


def view_row_counts(wh: Warehouse) -> DataFrame:
    """view_name and row_count of each staging view, read after publishing."""
    parts = [
        wh.staging(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for name in MODELS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_dim_date(wh: Warehouse, start: str = marts.CALENDAR_START, days: int = marts.CALENDAR_DAYS) -> DataFrame:
    return wh.replace_table(MARTS, "dim_date", marts.dim_date(wh.spark, start, days))


MART_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dim_customer": lambda wh: marts.dim_customer(wh.staging("stg_customers")),
    "dim_product": lambda wh: marts.dim_product(wh.staging("stg_products")),
    "fact_orders": lambda wh: marts.fact_orders(wh.staging("stg_orders"), wh.staging("stg_order_items")),
}


# Each output file of these marts is sorted on the column (a sort inside each
# write task, no shuffle), so Parquet row groups cover narrow date ranges and
# date-range reads skip the rest.
MART_FILE_ORDER = {"fact_orders": "order_date"}


@dataclass
class MartWrite:
    """Two-phase replacement of one mart: write a complete version, then publish it."""

    wh: Warehouse
    name: str
    location: str | None = None
    schema: object = None

    def write(self) -> None:
        df = MART_BUILDERS[self.name](self.wh)
        if self.name in MART_FILE_ORDER:
            df = df.sortWithinPartitions(MART_FILE_ORDER[self.name])
        self.location = self.wh.new_version(MARTS, self.name)
        df.write.parquet(self.location)
        self.schema = df.schema

    def publish(self) -> None:
        self.wh.publish(MARTS, self.name, self.location, self.schema)


def write_side_by_side(writes: list[MartWrite]) -> None:
    """Run independent mart writes together; Spark schedules their stages side by side."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w.write) for w in writes]:
            done.result()


def build_marts(wh: Warehouse, names=tuple(MART_BUILDERS)) -> None:
    """Write the marts side by side (they are independent), then publish each."""
    writes = [MartWrite(wh, name) for name in names]
    write_side_by_side(writes)
    for w in writes:
        w.publish()


def gates(wh: Warehouse) -> list[GateResult]:
    """Run the refresh gates on the stored marts and store their rows.

    Raises ``QualityGateError`` (after storing) when any gate failed.
    """
    try:
        results = quality.run_gates(wh.mart("fact_orders"), wh.mart("dim_customer"), wh.mart("dim_product"))
    except QualityGateError as failure:
        store_gate_results(wh, failure.results)
        raise
    store_gate_results(wh, results)
    return results


def store_gate_results(wh: Warehouse, results: list[GateResult]) -> DataFrame:
    return wh.replace_table(MARTS, GATE_RESULTS, quality.gate_frame(wh.spark, results))


@dataclass
class Step:
    name: str
    run: Callable[[], object]


@dataclass
class Refresh:
    """The daily refresh as ordered steps: five views, three marts, then the gates.

    The three marts are written side by side in one step and only then
    published one by one. Each mart is complete before the catalog points at
    it, so a refresh stopped after any step (or inside the write step) leaves
    every mart at its previous or its new complete version; running all steps
    again converges to the same tables as one clean run. Raw tables and the
    calendar are only read.
    """

    wh: Warehouse
    results: list[GateResult] = field(default_factory=list)

    def steps(self) -> list[Step]:
        out = [Step(f"view {m.name}", lambda m=m: publish_view(self.wh, m)) for m in MODELS.values()]
        writes = [MartWrite(self.wh, name) for name in MART_BUILDERS]
        out.append(Step("write marts", lambda: write_side_by_side(writes)))
        out += [Step(f"publish {w.name}", w.publish) for w in writes]
        out.append(Step("gates", self._gates))
        return out

    def _gates(self) -> None:
        try:
            self.results = gates(self.wh)
        except QualityGateError as failure:
            self.results = failure.results
            raise

    def run(self, stop_after: str | None = None) -> list[GateResult]:
        """Run the steps in order; ``stop_after`` ends the run after the named step."""
        for step in self.steps():
            step.run()
            if step.name == stop_after:
                break
        return self.results


def refresh(wh: Warehouse, retries: int = 1) -> list[GateResult]:
    """Rebuild views and marts, then gate them; a failed step is retried by itself.

    Raises ``QualityGateError`` listing every failed gate, after the marts
    have been replaced (so the failed build stays visible for inspection).
    Version folders this warehouse wrote and no longer uses (superseded
    marts, leftovers of a stopped run) are deleted once they are older than
    ``KEEP_VERSIONS``, so DataFrames opened before a refresh can still be read.
    """
    job = Refresh(wh)
    try:
        for step in job.steps():
            for left in range(retries, -1, -1):
                try:
                    step.run()
                    break
                except Exception:
                    if not left:
                        raise
                    log.warning("refresh step %r failed, retrying", step.name)
        return job.results
    finally:
        wh.vacuum(KEEP_VERSIONS)


# -- entry points over a folder of raw tables -----------------------------------------


def _warehouse_over(spark: SparkSession, raw_dir: str, label: str) -> Warehouse:
    wh = open_warehouse(spark, label)
    attach_raw(wh, raw_dir)
    return wh


def _built(spark: SparkSession, raw_dir: str, label: str, marts_needed=tuple(MART_BUILDERS)) -> Warehouse:
    """A warehouse with the views and the marts that a job reads."""
    wh = _warehouse_over(spark, raw_dir, label)
    publish_views(wh)
    build_marts(wh, marts_needed)
    return wh


def _staged(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Publish a staging model as a view of a warehouse and read it."""
    return publish_view(_warehouse_over(spark, raw_dir, "staging"), MODELS[name])


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _staged(spark, raw_dir, "stg_orders")


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _staged(spark, raw_dir, "stg_order_items")


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _staged(spark, raw_dir, "stg_customers")


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _staged(spark, raw_dir, "stg_products")


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _staged(spark, raw_dir, "stg_payments")


def publish_staging_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse_over(spark, raw_dir, "views")
    publish_views(wh)
    return view_row_counts(wh)


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse_over(spark, raw_dir, "fact")
    publish_views(wh)
    build_marts(wh, ("fact_orders",))
    return wh.mart("fact_orders")


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse_over(spark, raw_dir, "dim-customer")
    publish_views(wh)
    build_marts(wh, ("dim_customer",))
    return wh.mart("dim_customer")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse_over(spark, raw_dir, "dim-product")
    publish_views(wh)
    build_marts(wh, ("dim_product",))
    return wh.mart("dim_product")


def _gate_job(wh: Warehouse, run: Callable[[], list[GateResult]]) -> DataFrame:
    """Run a gate job that stores its rows and then raises on failure.

    The error is logged and the stored gate rows are returned either way.
    """
    try:
        run()
    except QualityGateError as failure:
        log.warning("%s", failure)
    return wh.mart(GATE_RESULTS)


def _store_then_enforce(wh: Warehouse, gate: DataFrame) -> list[GateResult]:
    results = quality.collect_gates(gate)
    store_gate_results(wh, results)
    return quality.enforce(results)


def dq_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _built(spark, raw_dir, "gate-rows", ("fact_orders",))
    gate = quality.row_count_gate(wh.mart("fact_orders"))
    return _gate_job(wh, lambda: _store_then_enforce(wh, gate))


def dq_orphaned_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _built(spark, raw_dir, "gate-customers", ("fact_orders", "dim_customer"))
    gate = quality.orphaned_customers_gate(wh.mart("fact_orders"), wh.mart("dim_customer"))
    return _gate_job(wh, lambda: _store_then_enforce(wh, gate))


def dq_orphaned_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _built(spark, raw_dir, "gate-products", ("fact_orders", "dim_product"))
    gate = quality.orphaned_products_gate(wh.mart("fact_orders"), wh.mart("dim_product"))
    return _gate_job(wh, lambda: _store_then_enforce(wh, gate))


def quality_gates(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _built(spark, raw_dir, "gates")
    return _gate_job(wh, lambda: gates(wh))


def refresh_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily refresh over stored raw tables; returns its gate rows."""
    wh = _warehouse_over(spark, raw_dir, "refresh")
    build_dim_date(wh)
    return _gate_job(wh, lambda: refresh(wh))


def refresh_restart(spark: SparkSession, raw_dir: str, stop_after: str = "publish dim_customer") -> DataFrame:
    """A refresh stopped after ``stop_after``, then run again to completion.

    Returns each mart's row count after the rerun.
    """
    wh = _warehouse_over(spark, raw_dir, "restart")
    build_dim_date(wh)
    Refresh(wh).run(stop_after=stop_after)
    try:
        Refresh(wh).run()
    except QualityGateError as failure:
        log.warning("%s", failure)
    wh.vacuum()
    parts = [
        wh.mart(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in MART_BUILDERS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- dashboard ---------------------------------------------------------------------------

def dashboard_tables(wh: Warehouse, k: int = 10) -> None:
    """Recompute the four dashboard visuals from the stored marts and store them.

    The four jobs are independent and are submitted together.
    """
    fact, customers, products = wh.mart("fact_orders"), wh.mart("dim_customer"), wh.mart("dim_product")
    visuals = {
        "monthly_revenue": reports.monthly_revenue(fact),
        "top_categories": reports.top_categories(fact, products, k),
        "revenue_by_state": reports.revenue_by_state(fact, customers),
        "kpis": reports.kpis(fact),
    }
    with ThreadPoolExecutor(max_workers=len(visuals)) as pool:
        for done in [pool.submit(wh.replace_table, MARTS, name, df) for name, df in visuals.items()]:
            done.result()


def dashboard_long(wh: Warehouse) -> DataFrame:
    """The stored visuals as one long table (visual, label, value)."""
    monthly = wh.mart("monthly_revenue").select(
        F.lit("monthly_revenue").alias("visual"),
        month_label(F.col("year"), F.col("month")).alias("label"),
        F.col("revenue").alias("value"),
    )
    top = wh.mart("top_categories").select(
        F.lit("top_categories").alias("visual"),
        F.col("product_category_name").alias("label"),
        F.col("revenue").alias("value"),
    )
    states = wh.mart("revenue_by_state").select(
        F.lit("revenue_by_state").alias("visual"),
        F.col("customer_state").alias("label"),
        F.col("revenue").alias("value"),
    )
    cards = wh.mart("kpis").select(
        F.lit("kpi").alias("visual"),
        F.explode(
            F.array(
                F.struct(F.lit("total_revenue").alias("label"), F.col("total_revenue").alias("value")),
                F.struct(F.lit("order_count").alias("label"), F.col("order_count").cast("double").alias("value")),
                F.struct(F.lit("avg_delivery_days").alias("label"), F.col("avg_delivery_days").alias("value")),
            )
        ).alias("card"),
    ).select("visual", "card.label", "card.value")
    return monthly.unionByName(top).unionByName(states).unionByName(cards)


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _built(spark, raw_dir, "dashboard")
    dashboard_tables(wh)
    return dashboard_long(wh)


# -- the item ledger -------------------------------------------------------------------------

def build_item_ledger(wh: Warehouse) -> DataFrame:
    """Store every sold item once, and apart from it the item rows that lack a key."""
    raw = {name: wh.raw(name) for name in DATASETS}
    wh.replace_table(MARTS, "items_without_key", ledger.items_without_key(raw["order_items"]))
    return wh.replace_table(MARTS, "item_ledger", ledger.item_ledger(raw).sortWithinPartitions("order_date"))


def item_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_item_ledger(_warehouse_over(spark, raw_dir, "ledger"))


# -- layout and reuse ---------------------------------------------------------------------

def _partitions(spark: SparkSession) -> int:
    """As many files as a shuffle has partitions, which is set to suit the data's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_fact(wh: Warehouse, files: int, key: str = "order_date") -> DataFrame:
    """Rewrite the stored fact clustered on ``key`` into at most ``files`` files.

    The per-file key ranges are stored beside it (``fact_orders_file_ranges``)
    so range queries can open only the files that can hold matching rows.
    """
    clustered = layout.cluster_by(wh.mart("fact_orders"), key, files)
    location = wh.new_version(MARTS, "fact_orders")
    clustered.write.parquet(location)
    ranges = layout.file_ranges(wh.spark.read.parquet(location), key)
    wh.replace_table(MARTS, "fact_orders_file_ranges", ranges)
    wh.publish(MARTS, "fact_orders", location, clustered.schema)
    return wh.mart("fact_orders")


def spend_from_clustered(wh: Warehouse, start: str, end: str) -> DataFrame:
    """customer_spend reading only the clustered fact files whose dates meet the range.

    Ranges of a fact that has since been rebuilt don't describe its files; the
    whole table is then read.
    """
    fact = wh.mart("fact_orders")
    ranges = wh.mart("fact_orders_file_ranges")
    described = ranges.select("file").first()
    if described and not any(path_part(f).rsplit("/", 1)[0] == path_part(described.file).rsplit("/", 1)[0] for f in fact.inputFiles()[:1]):
        return reports.customer_spend(fact, start, end)
    files = layout.matching_files(ranges, start, end)
    if files:
        fact = wh.spark.read.schema(fact.schema).parquet(*files)
    else:
        fact = fact.limit(0)
    return reports.customer_spend(fact, start, end)


def cluster_fact_by_date(spark: SparkSession, raw_dir: str, files: int | None = None) -> DataFrame:
    wh = _built(spark, raw_dir, "cluster", ("fact_orders",))
    return cluster_fact(wh, files or _partitions(spark))


def clustering_info(spark: SparkSession, raw_dir: str, files: int | None = None) -> DataFrame:
    wh = _built(spark, raw_dir, "cluster-info", ("fact_orders",))
    cluster_fact(wh, files or _partitions(spark))
    return layout.clustering_info(wh.mart("fact_orders"), "order_date")


def clustered_customer_spend(
    spark: SparkSession,
    raw_dir: str,
    start: str = reports.JUNE_2017[0],
    end: str = reports.JUNE_2017[1],
    files: int | None = None,
) -> DataFrame:
    wh = _built(spark, raw_dir, "cluster-spend", ("fact_orders",))
    cluster_fact(wh, files or _partitions(spark))
    return spend_from_clustered(wh, start, end)


def cached_customer_spend(
    spark: SparkSession,
    raw_dir: str,
    enabled: bool = True,
    start: str = reports.JUNE_2017[0],
    end: str = reports.JUNE_2017[1],
) -> DataFrame:
    """customer_spend run twice with reuse on or off; the second run's rows are returned.

    With reuse on, the first run keeps its result and the repeated run is
    answered from it; the kept result is released before returning.
    """
    from retail_marts.plans.analytics import customer_spend

    first = customer_spend(spark, raw_dir, start, end)
    with layout.reuse(first, enabled) as kept:
        kept.count()
        repeated = customer_spend(spark, raw_dir, start, end)
        # written to the shared checkpoint folder while the kept result serves it
        result = repeated.checkpoint(eager=True)
    return result
