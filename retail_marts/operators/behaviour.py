"""What customers do: how recently, often and for how much they buy, what they buy together, and how long they wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import money_sum, to_amount
from retail_marts.operators.layout import running_totals
from retail_marts.sources.scratch import shared_root

#: Products of one order that are paired in one task; a larger order is cut into parts.
BASKET_PART = 256

#: Stages of a delivery, each from one time of an order to another.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def _kept(rows: DataFrame) -> DataFrame:
    """The rows written to the session's shared folder, for results that several later steps read."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def customer_rfm(items: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of each person's last order date, number of orders and spend, among all persons.

    ``items`` has a row per sold item: customer_unique_id, order_id, order_date
    and price. A score tells how many persons have a worse value, so it is read
    from running totals over the different values: no task ever ranks all persons.
    """
    persons = items.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_unique_id").agg(
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.round(F.coalesce(money_sum("price"), F.lit(0)), 2).alias("total_spend"),
    )
    persons = _kept(persons)
    count, latest = persons.agg(F.count(F.lit(1)), F.max("last_date")).first()
    scores = {"last_date": "recency_score", "order_count": "frequency_score", "total_spend": "spend_score"}
    scored = persons
    for value, score in scores.items():
        per_value = running_totals(persons.groupBy(value).agg(F.count(F.lit(1)).alias("n")), value, ["n"])
        worse = F.col("n_upto") - F.col("n")
        scored = scored.join(per_value.select(value, (1 + F.floor(5 * worse / F.lit(count))).cast("int").alias(score)), value)
    return scored.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), "last_date").alias("recency_days"),
        "order_count",
        to_amount("total_spend").alias("total_spend"),
        *scores.values(),
    )


def pairs_within(rows: DataFrame, group: str, member: str, part_size: int = BASKET_PART) -> DataFrame:
    """All pairs a < b of different members of each group; ``rows`` holds each (group, member) once.

    A large group is cut into parts and each pair of parts is joined by itself,
    so its pairs spread over many tasks.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / part_size).cast("int")
    sized = rows.select(group, member, parts.alias("parts")).withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    cells = sized.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cells = cells.select(group, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", member)
    cells = cells.repartition(group, "i", "j")  # dealt out before pairing, also when the planner would broadcast a side
    left, right = (cells.withColumnsRenamed({"part": f"part_{x}", member: x}) for x in "ab")
    return left.join(right, [group, "i", "j"]).where("a < b AND (i = j OR part_a <> part_b)").select(group, "a", "b")


def products_bought_together(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Pairs of products in the same orders: how many orders hold both and each, and the lift over chance."""
    held = stg_order_items.where("product_id IS NOT NULL").join(stg_orders, "order_id", "left_semi")
    baskets = _kept(held.select("order_id", "product_id").distinct())
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = pairs_within(baskets, "order_id", "product_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    for x in "ab":
        together = together.join(each.withColumnsRenamed({"product_id": x, "orders": f"orders_{x}"}), x)
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_stage_durations(orders: DataFrame) -> DataFrame:
    """Orders, median and 90th percentile hours of each delivery stage by purchase month; ``orders`` has one row per order.

    Equal lengths are counted before the percentiles are taken, so a task
    holds a stage's different lengths of one month, not its orders. Times have
    no zone, and neither has their difference.
    """
    length = "CAST(CAST({1} - {0} AS INTERVAL SECOND) AS DECIMAL(20, 6))"
    lengths = F.array(*(F.struct(F.lit(stage).alias("stage"), F.expr(length.format(*ends)).alias("seconds")) for stage, ends in STAGES.items()))
    bought = F.col("order_purchase_timestamp")
    rows = orders.where(bought.isNotNull()).select(F.year(bought).alias("year"), F.month(bought).alias("month"), F.inline(lengths))
    counted = rows.where("seconds IS NOT NULL").groupBy("year", "month", "stage", "seconds").agg(F.count(F.lit(1)).alias("n"))
    hours = F.percentile(F.col("seconds").cast("double"), [0.5, 0.9], F.col("n"))
    found = counted.groupBy("year", "month", "stage").agg(F.sum("n").alias("orders"), hours.alias("at"))
    return found.select("year", "month", "stage", "orders", (F.col("at")[0] / 3600).alias("median_hours"), (F.col("at")[1] / 3600).alias("p90_hours"))
