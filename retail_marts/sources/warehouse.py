"""The warehouse: raw, staging and marts namespaces in the Spark catalog.

Tables are Parquet directories registered as external catalog tables.
Replacing a table never overwrites it in place: the new rows are written to a
fresh version directory, and only once that write has committed is the
catalog entry pointed at it. Readers therefore see either the old complete
version or the new complete version; a job stopped part-way leaves at most an
unreferenced directory behind, and a rerun simply writes another version.

A table can also grow: each delivery is a complete folder that one catalog
update adds to the table as a part, so a delivery is there as a whole or not at
all, and adding it again changes nothing.

Staging models are catalog views over the raw tables, so they follow every
later change of a raw table without being rebuilt.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts.functions.keys import spread_null_key
from retail_marts.schemas import DATASETS
from retail_marts.sources.files import delete

RAW, STAGING, MARTS = "raw", "staging", "marts"
LAYERS = (RAW, STAGING, MARTS)

#: Partition column of tables that grow by deliveries, hidden when they are read; and the part of what was there before.
PART, FIRST_PART = "delivery", "initial"

STAGING_VIEWS = ("stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_payments")
CORE_MARTS = ("fact_orders", "dim_customer", "dim_product", "dim_date")
REPORT_TABLES = ("monthly_revenue", "top_categories", "revenue_by_state", "kpis")

#: What the gates and the clustering store beside the marts.
CHECK_TABLES = ("dq_results", "fact_orders_file_ranges", "delivery_report", "item_ledger", "items_without_key")


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Namespaces ``<prefix>_raw``, ``<prefix>_staging`` and ``<prefix>_marts``
    whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "retail", raw_buckets: int | None = None):
        """``raw_buckets``: when set, loaded raw tables with a bucket key (orders
        and order items, on order_id) are stored in that many buckets, so the
        fact join reads co-partitioned sides and shuffles neither."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.raw_buckets = raw_buckets
        # version folders written by this object, and where each table points now
        self._made: list[str] = []
        self._current: dict[tuple[str, str], list[str]] = {}
        self._lock = threading.Lock()

    # -- names ---------------------------------------------------------------

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{_quote(self.namespace(layer))}.{_quote(name)}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name)).drop(PART)

    def raw(self, dataset: str) -> DataFrame:
        return self.table(RAW, dataset)

    def staging(self, view: str) -> DataFrame:
        return self.table(STAGING, view)

    def mart(self, name: str) -> DataFrame:
        return self.table(MARTS, name)

    # -- namespaces ----------------------------------------------------------

    def create_namespaces(self) -> None:
        """Create the three namespaces, each located under the warehouse root."""
        for layer in LAYERS:
            ns = self.namespace(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote(ns)} LOCATION {_text(f'{self.root}/{ns}.db')}"
            )

    def reset(self) -> None:
        """Drop the raw tables, staging views and marts if present.

        Only catalog entries are dropped: every table is external, so no data
        file is deleted. Namespaces are created when missing.
        """
        self.create_namespaces()
        for dataset in DATASETS:
            for name in (dataset, rejects_table(dataset)):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(RAW, name)}")
        for view in STAGING_VIEWS:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(STAGING, view)}")
        for name in CORE_MARTS + REPORT_TABLES + CHECK_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(MARTS, name)}")

    # -- tables --------------------------------------------------------------

    def new_version(self, layer: str, name: str) -> str:
        """A fresh directory for the next version of a table (not created yet)."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        location = f"{self.root}/{self.namespace(layer)}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"
        with self._lock:
            self._made.append(location)
        return location

    def publish(
        self,
        layer: str,
        name: str,
        location: str,
        schema: StructType | str,
        buckets: tuple[str, int] | None = None,
    ) -> None:
        """Point the catalog table at a complete directory of Parquet files.

        An existing table with the same schema is repointed in one catalog
        update; a change of schema or bucketing drops and recreates the entry. ``buckets``
        (key, count) declares files written bucketed by ``write_bucketed``.
        """
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        fqn = self.qualified(layer, name)
        with self._lock:
            self._current[(layer, name)] = [location]
        if buckets is not None:
            key, count = buckets
            self.spark.sql(f"DROP TABLE IF EXISTS {fqn}")
            self.spark.sql(
                f"CREATE TABLE {fqn} ({ddl}) USING parquet "
                f"CLUSTERED BY ({_quote(key)}) SORTED BY ({_quote(key)}) INTO {count} BUCKETS "
                f"LOCATION {_text(location)}"
            )
            return
        if self.exists(layer, name):
            current = self.spark.table(fqn).schema
            wanted = StructType.fromDDL(ddl)
            same = [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in wanted]
            if same and not self._bucketed(fqn):
                self.spark.sql(f"ALTER TABLE {fqn} SET LOCATION {_text(location)}")
                self.spark.catalog.refreshTable(fqn)
                return
            self.spark.sql(f"DROP TABLE {fqn}")
        self.spark.sql(f"CREATE TABLE {fqn} ({ddl}) USING parquet LOCATION {_text(location)}")

    def _bucketed(self, fqn: str) -> bool:
        """Whether the catalog expects a table's files to be bucketed."""
        return int(self._described(fqn, "Num Buckets") or 0) > 0

    def _described(self, fqn: str, field: str) -> str | None:
        """What the catalog says about a table in one field of its description."""
        rows = self.spark.sql(f"DESCRIBE EXTENDED {fqn}").where(F.col("col_name") == field).collect()
        return rows[-1]["data_type"] if rows else None

    def append(self, layer: str, name: str, part: str, location: str, schema: StructType | str) -> None:
        """Add a complete folder of Parquet files to a table as ``part``, unless the table has that part.

        The files that the table had before stay where they are. A plain table
        is first described anew as one that has parts: under another name that
        then takes the table's place, so a stop in between is made good by the
        next call. Bucketing ends there, as added files are not bucketed.
        """
        fqn, parted = self.qualified(layer, name), f"{name}_in_parts"
        if not self.exists(layer, name) or PART not in self.spark.table(fqn).columns:
            if self.exists(layer, name) or not self.exists(layer, parted):
                ddl, root = schema if isinstance(schema, str) else schema.toDDL(), self.new_version(layer, name)
                self._keep(layer, name, root)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, parted)} ({ddl}, {PART} STRING) USING parquet "
                    f"PARTITIONED BY ({PART}) LOCATION {_text(root)}"
                )
            if self.exists(layer, name):
                self._add_part(self.qualified(layer, parted), FIRST_PART, self._described(fqn, "Location"))
                self.spark.sql(f"DROP TABLE {fqn}")
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, parted)} RENAME TO {fqn}")
        self._add_part(fqn, part, location)
        self._keep(layer, name, location)

    def has_part(self, layer: str, name: str, part: str) -> bool:
        """Whether a delivery is in a table already."""
        if not self.exists(layer, name) or PART not in self.spark.table(self.qualified(layer, name)).columns:
            return False
        return not self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, name)} PARTITION ({PART} = {_text(part)})").isEmpty()

    def _keep(self, layer: str, name: str, location: str) -> None:
        with self._lock:
            self._current.setdefault((layer, name), []).append(location)

    def _add_part(self, fqn: str, part: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {fqn} ADD IF NOT EXISTS PARTITION ({PART} = {_text(part)}) LOCATION {_text(location)}")

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the new complete version of a table and return it."""
        location = self.new_version(layer, name)
        df.write.parquet(location)
        self.publish(layer, name, location, df.schema)
        return self.table(layer, name)

    def write_bucketed(self, layer: str, name: str, df: DataFrame, key: str, count: int) -> str:
        """Write ``df`` as a new version hash-bucketed on ``key``; returns its folder.

        Rows are shuffled once into ``count`` partitions by the key and each
        writes one sorted file per bucket; rows with a NULL key are spread over
        all partitions, each of which writes a part of their bucket. Spark writes bucket files only
        through a catalog table, so a scratch entry is created and dropped
        (the table is external: its files stay).
        """
        location = self.new_version(layer, name)
        scratch = self.qualified(layer, f"{name}_w{uuid.uuid4().hex[:8]}")
        (
            df.repartition(count, spread_null_key(key, *(c for c in df.columns if c != key)))
            .write.bucketBy(count, key)
            .sortBy(key)
            .option("path", location)
            .format("parquet")
            .saveAsTable(scratch)
        )
        self.spark.sql(f"DROP TABLE {scratch}")
        return location

    def register(self, layer: str, name: str, location: str, schema: StructType | str) -> DataFrame:
        """Register existing Parquet data (not owned by the warehouse) as a table."""
        self.publish(layer, name, location, schema)
        return self.table(layer, name)

    def vacuum(self, keep: timedelta = timedelta(0)) -> list[str]:
        """Delete the version folders this warehouse wrote that no table uses now.

        Folders made less than ``keep`` ago stay, so that DataFrames opened on
        them can still be read.

        Only folders written through this object in this run are considered:
        superseded versions and leftovers of writes that never got published.
        Call it when no job of this warehouse is running and no DataFrame read
        from an older version is still needed.
        """
        with self._lock:
            live = [location for locations in self._current.values() for location in locations]
            before = (datetime.now(timezone.utc) - keep).strftime("%Y%m%dT%H%M%S")
            due = [p for p in self._made if p.rsplit("/v", 1)[1].split("-")[0] <= before]
            stale = [p for p in due if not any(loc == p or loc.startswith(p + "/") for loc in live)]
            self._made = [p for p in self._made if p not in stale]
        for location in stale:
            delete(self.spark, location)
        return stale

    def replace_view(self, layer: str, name: str, select_sql: str) -> DataFrame:
        """Create or replace a catalog view defined by a SELECT statement."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {select_sql}")
        return self.table(layer, name)


def rejects_table(dataset: str) -> str:
    """Name of the raw-namespace table holding a dataset's rejected lines."""
    return f"{dataset}_rejects"

