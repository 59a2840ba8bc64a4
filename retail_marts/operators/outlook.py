"""What is still to come: money of instalments, orders on their way, and deliveries that may be late.

Each function takes rows that count once for their key (``ledger.one_per_key``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.ledger import look_up
from retail_marts.sources.scratch import shared_root

#: More instalments than this are taken for a wrong entry, and the payment for a single one.
MOST_INSTALMENTS = 99

#: Orders without a delivery time that aren't on their way any more.
CLOSED = ("delivered", "canceled", "unavailable")

#: An order's outcome is learned once its promised date is so many days past, when nearly all late ones have arrived.
SETTLED_DAYS = 30

#: What a purchase shows of an order, as numbers.
PURCHASE_FEATURES = ("log_promised", "promised", "items", "sellers", "log_freight", "log_weight", "near")


def instalment_cash_flow(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Instalments and money by calendar month and payment type; the first month gets the cents that don't divide evenly.

    Payments of the same purchase month, type and number of instalments are
    added up before they are spread over months, so only totals are repeated.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", F.trunc("order_purchase_timestamp", "month").alias("first"))
    cents = (F.col("payment_value").try_cast("decimal(20,2)") * 100).cast("bigint")
    n = F.when(F.col("payment_installments").between(1, MOST_INSTALMENTS), F.col("payment_installments")).otherwise(1).cast("int")
    paid = payments.select("order_id", "payment_type", cents.alias("cents"), n.alias("n")).where("cents IS NOT NULL")
    totals = paid.join(bought, "order_id").groupBy("first", "payment_type", "n").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.expr("cents div n")).alias("each"), F.sum(F.expr("cents % n")).alias("rest")
    )
    months = totals.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("later"))
    month = F.add_months("first", F.col("later"))
    amount = F.col("each") + F.when(F.col("later") == 0, F.col("rest")).otherwise(0)
    due = months.select(F.year(month).alias("year"), F.month(month).alias("month"), "payment_type", "payments", amount.alias("cents"))
    return due.groupBy("year", "month", "payment_type").agg(F.sum("payments").alias("instalments"), (F.sum("cents") / F.lit(100.0)).alias("amount"))


def order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed, delivered, still open and overdue for each customer state and calendar day.

    An order only changes the counts on the days it is placed, becomes overdue
    and is delivered. These changes are added up for each state and day, and
    running sums over a state's days give the rest.
    """
    day = {c: F.col(f"order_{c}").cast("date") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date")}
    delivered = F.greatest(day["delivered_customer_date"], day["purchase_timestamp"])
    known = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "customer_id",
        day["purchase_timestamp"].alias("placed"),
        F.when(day["delivered_customer_date"].isNotNull(), delivered).alias("delivered"),
        F.greatest(F.date_add(day["estimated_delivery_date"], 1), day["purchase_timestamp"]).alias("late_from"),
        day["estimated_delivery_date"].isNotNull().alias("promised"),
        F.coalesce(F.lower(F.trim("order_status")).isin(*CLOSED), F.lit(False)).alias("closed"),
    )
    counted = known.where("delivered IS NOT NULL OR NOT closed")
    late = F.col("promised") & (F.col("delivered").isNull() | (F.col("late_from") < F.col("delivered")))

    def change(on: str, placed: int, done: int, overdue: Column | int) -> Column:
        values = {"placed": placed, "delivered": done, "overdue": overdue}
        return F.struct(F.col(on).alias("day"), *((v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(k) for k, v in values.items()))

    changes = F.array(change("placed", 1, 0, 0), change("delivered", 0, 1, -late.cast("int")), change("late_from", 0, 0, late.cast("int")))
    # added up per customer first, so that a customer with very many orders is a few rows in the join
    sums = [F.sum(c).alias(c) for c in ("placed", "delivered", "overdue")]
    per_customer = counted.select("customer_id", F.inline(changes)).where("day IS NOT NULL").groupBy("customer_id", "day").agg(*sums)
    per_state = per_customer.join(customers.select("customer_id", "customer_state"), "customer_id", "left").groupBy("customer_state", "day").agg(*sums)
    shared_root(orders.sparkSession)
    per_state = per_state.checkpoint()
    first, last = per_state.where("placed > 0").agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    calendar = per_state.select("customer_state").distinct().select("customer_state", days, *(F.lit(0).cast("bigint").alias(c) for c in ("placed", "delivered", "overdue")))
    daily = calendar.unionByName(per_state.where(F.col("day") <= F.lit(last))).groupBy("customer_state", "day").agg(*sums)
    upto = Window.partitionBy("customer_state").orderBy("day")
    still_open = F.sum(F.col("placed") - F.col("delivered")).over(upto)
    return daily.select("customer_state", "day", "placed", "delivered", still_open.alias("still_open"), F.sum("overdue").over(upto).alias("overdue"))


def purchase_features(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order that has a purchase time and a promised date, with ``PURCHASE_FEATURES``; nothing that happens later is used."""
    promised = F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")
    rows = orders.where("order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    parts = look_up(look_up(items, products.select("product_id", "product_weight_g"), "product_id"), sellers.select("seller_id", "seller_state"), "seller_id")
    amount = lambda c: F.sum(F.when(~F.isnan(c) & F.col(c).between(0, 1e9), F.col(c)))
    baskets = parts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.log1p(amount("freight_value")).alias("log_freight"),
        F.log1p(amount("product_weight_g")).alias("log_weight"),
        F.min("seller_state").alias("from_state"),
        F.max("seller_state").alias("other_state"),
    )
    near = (F.col("from_state") == F.col("customer_state")) & (F.col("other_state") == F.col("customer_state"))
    found = rows.join(baskets, "order_id", "left").select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        promised.cast("double").alias("promised"),
        F.log1p(F.greatest(promised, F.lit(0))).alias("log_promised"),
        near.cast("double").alias("near"),
        *(F.col(c).cast("double").alias(c) for c in ("items", "sellers", "log_freight", "log_weight")),
    )
    return found.fillna(0.0, [*PURCHASE_FEATURES])


def was_late() -> Column:
    """Whether an order came after its promised date; NULL if it hasn't come."""
    return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")


def fit_late_risk(rows: DataFrame, cutoff: str) -> PipelineModel | None:
    """Learn from orders settled before the cutoff how likely a purchase is to arrive late; None if they don't hold both outcomes."""
    before = F.lit(cutoff).cast("date")
    settled = rows.where((F.date_add("order_estimated_delivery_date", SETTLED_DAYS) < before) & (F.col("order_purchase_timestamp") < before) & (F.col("order_delivered_customer_date") < before))
    shared_root(rows.sparkSession)
    labelled = settled.select(*PURCHASE_FEATURES, was_late().cast("double").alias("late")).checkpoint()
    if labelled.select("late").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=[*PURCHASE_FEATURES], outputCol="features"), LogisticRegression(labelCol="late", regParam=1e-4)]
    return Pipeline(stages=steps).fit(labelled)


def late_risk(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """order_id, was_late and late_risk of each order; without a model nothing is known, and the risk is one half."""
    if model is None:
        return rows.select("order_id", was_late().alias("was_late"), F.lit(0.5).alias("late_risk"))
    return model.transform(rows).select("order_id", was_late().alias("was_late"), vector_to_array("probability")[1].alias("late_risk"))
