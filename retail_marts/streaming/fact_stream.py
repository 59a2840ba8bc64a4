"""The item-grain fact built incrementally while orders and items stream in.

Orders and items are ingested from their stage folders by the stage-ingest
streams; this query reads both raw outputs as streams and inner-joins them on
order_id with Spark's stream-stream join. Without a watermark every order and
item stays in the join state, so an item that arrives long before or after
its order still meets it, and each matching pair is emitted exactly once.
Each batch of matches is written to a folder of its own, which then becomes a
part of the warehouse's fact table in one catalog update. A batch repeated
after a stop finds its part added, or writes it anew, so nothing is there twice. Without a warehouse the result goes to a Parquet file sink, whose log
does the same for a bare folder.

State size grows with the data, so ``start(..., state_store="rocksdb")``
runs the join on the RocksDB state store, which keeps the state on local
disk and checkpoints it incrementally, instead of in executor memory.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_marts.operators import marts, staging
from retail_marts.schemas import FACT_SCHEMA_DDL, RAW_ORDER_ITEMS, RAW_ORDERS
from retail_marts.sources.warehouse import MARTS, Warehouse
from retail_marts.streaming import stage_ingest

#: Bytes of new files that one batch takes. Every batch of the join opens and saves the state of all its
#: partitions, however little it brings, so that one batch for each file would take longest for small files.
BATCH_BYTES = 256 << 20

STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_store(spark: SparkSession, name: str | None):
    """Use a state store provider for queries started inside the block.

    A query takes the provider when it starts (and keeps it in its
    checkpoint), so the session setting is restored right afterwards.
    """
    if name is None:
        yield
        return
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, STATE_STORES[name])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def fact_stream(
    spark: SparkSession, raw_target: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """Streaming fact rows from the ingested orders and items of ``raw_target``."""

    def rows(dataset, schema):
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(stage_ingest.rows_location(raw_target, dataset))

    orders = staging.stg_orders(rows("orders", RAW_ORDERS))
    items = staging.stg_order_items(rows("order_items", RAW_ORDER_ITEMS))
    return marts.fact_orders(orders, items)


def start(
    spark: SparkSession,
    raw_target: str,
    fact_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    processing_time: str = "1 minute",
    state_store: str | None = None,
    warehouse: Warehouse | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start appending matched fact rows to the warehouse's fact table, or to the Parquet folder ``fact_dir`` alone.

    A batch takes at most ``files_per_batch`` new files of each side, or as many
    as hold ``bytes_per_batch`` (at least one); give one of the two.
    ``state_store`` names the join's state store ("rocksdb"); by default the
    session's own is used. A restarted query keeps the one it started with.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        part = f"stream-{batch_id:010d}"
        if not warehouse.has_part(MARTS, "fact_orders", part):
            folder = f"{fact_dir.rstrip('/')}/{part}-{uuid.uuid4().hex[:8]}"
            batch.write.parquet(folder)
            warehouse.append(MARTS, "fact_orders", part, folder, FACT_SCHEMA_DDL)

    writer = fact_stream(spark, raw_target, files_per_batch, bytes_per_batch).writeStream.outputMode("append")
    writer = writer.foreachBatch(add) if warehouse else writer.format("parquet").option("path", fact_dir)
    writer = writer.option("checkpointLocation", f"{fact_dir.rstrip('/')}_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with _state_store(spark, state_store):
        return writer.start()


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The committed fact rows of the sink (read through its log)."""
    return spark.read.schema(FACT_SCHEMA_DDL).parquet(fact_dir)


def run_to_completion(spark: SparkSession, stage_root: str, target: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Ingest items first and orders later, joining after each arrival.

    Items wait in the join state until their orders arrive; the final fact
    equals the batch fact of the same files.
    """
    raw_target = f"{target.rstrip('/')}/raw"
    fact_dir = f"{target.rstrip('/')}/fact_orders"
    for dataset in ("order_items", "orders"):
        stage_ingest.start(spark, stage_root, raw_target, dataset, available_now=True, bytes_per_batch=BATCH_BYTES).awaitTermination()
        start(spark, raw_target, fact_dir, available_now=True, bytes_per_batch=BATCH_BYTES, warehouse=warehouse).awaitTermination()
    return warehouse.mart("fact_orders") if warehouse else read_fact(spark, fact_dir)
