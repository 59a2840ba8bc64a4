"""Dashboard and analysis reports over the fact table.

Revenue is the sum of ``price`` (freight excluded), NULL prices ignored, and
NULL when a group has no price at all. Sums are exact (``functions.money``),
so reports that join a dimension first pre-aggregate the fact on the join key
and join the much smaller per-key totals: a fact row matching several
dimension rows still contributes once per match, exactly as the row-level join
would, but the join and its shuffle see one row per key instead of one per
item. Distinct counts are planned by Spark on (group, counted key) first, so a
hot group (one seller ships about a tenth of all items) is spread over many
tasks before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.keys import spread_null_key
from retail_marts.functions.money import money, money_sum, partial_sum, to_amount
from retail_marts.operators.star import on_calendar

JUNE_2017 = ("2017-06-01", "2017-06-30")


def _revenue(col: str = "price", alias: str = "revenue") -> F.Column:
    return to_amount(money_sum(col)).alias(alias)


def _year_month() -> list[F.Column]:
    return [F.year("order_date").alias("year"), F.month("order_date").alias("month")]


def in_date_range(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Fact rows whose order_date lies in [start, end]; a NULL date never does."""
    return fact.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# -- spend ---------------------------------------------------------------------


def customer_spend(fact: DataFrame, start: str = JUNE_2017[0], end: str = JUNE_2017[1]) -> DataFrame:
    """Total item spend per customer_id over an inclusive order-date range."""
    return (
        in_date_range(fact, start, end)
        .groupBy("customer_id")
        .agg(_revenue(alias="total_spend"))
    )


def customer_spend_by_person(
    fact: DataFrame, dim_customer: DataFrame, start: str = JUNE_2017[0], end: str = JUNE_2017[1]
) -> DataFrame:
    """Spend and distinct orders per customer_unique_id over a date range.

    Fact rows are first reduced to (customer_id, order_id) totals, then joined
    to every customer row with that id (unmatched ids give a NULL person).
    """
    per_order = (
        in_date_range(fact, start, end)
        .groupBy("customer_id", "order_id")
        .agg(money_sum("price").alias("_spend"))
    )
    people = dim_customer.select(F.col("customer_id").alias("_key"), "customer_unique_id")
    return (
        per_order.withColumn("_key", spread_null_key("customer_id", "order_id"))
        .join(people, "_key", "left")
        .groupBy("customer_unique_id")
        .agg(
            to_amount(partial_sum("_spend")).alias("total_spend"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


# -- trends and cards ------------------------------------------------------------


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of order_date; NULL dates form one row."""
    return fact.groupBy(*_year_month()).agg(_revenue())


def kpis(fact: DataFrame) -> DataFrame:
    """Total revenue, distinct orders and mean delivery days at item grain."""
    return fact.agg(
        _revenue(alias="total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def avg_delivery_days_per_order(fact: DataFrame) -> DataFrame:
    """Mean delivery days over distinct (order_id, delivery_days) pairs."""
    pairs = fact.where(F.col("delivery_days").isNotNull()).select("order_id", "delivery_days").distinct()
    return pairs.agg(F.avg("delivery_days").alias("avg_delivery_days"))


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """The three dashboard cards per calendar month."""
    return fact.groupBy(*_year_month()).agg(
        _revenue(),
        F.count_distinct("order_id").alias("order_count"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, freight, item rows and distinct orders per seller."""
    return fact.groupBy("seller_id").agg(
        _revenue(),
        _revenue("freight_value", "freight"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"),
    )


# -- breakdowns through the customer dimension -------------------------------------


def _with_state(per_customer: DataFrame, dim_customer: DataFrame) -> DataFrame:
    states = dim_customer.select("customer_id", "customer_state")
    return per_customer.join(states, "customer_id", "left")


def revenue_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per customer state (unmatched customers under a NULL state)."""
    per_customer = fact.groupBy("customer_id").agg(money_sum("price").alias("_rev"))
    return (
        _with_state(per_customer, dim_customer)
        .groupBy("customer_state")
        .agg(to_amount(partial_sum("_rev")).alias("revenue"))
    )


def revenue_by_state_month(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per (customer state, year, month)."""
    per_customer = fact.groupBy("customer_id", *_year_month()).agg(money_sum("price").alias("_rev"))
    return (
        _with_state(per_customer, dim_customer)
        .groupBy("customer_state", "year", "month")
        .agg(to_amount(partial_sum("_rev")).alias("revenue"))
    )


def delivery_days_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean delivery days per customer state at item grain, with the rows counted."""
    per_customer = fact.groupBy("customer_id").agg(
        F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n")
    )
    totals = (
        _with_state(per_customer, dim_customer)
        .groupBy("customer_state")
        .agg(F.sum("_days").alias("_days"), F.sum("_n").alias("delivered_rows"))
    )
    return totals.select(
        "customer_state",
        (F.col("_days") / F.when(F.col("delivered_rows") > 0, F.col("delivered_rows"))).alias(
            "avg_delivery_days"
        ),
        F.coalesce(F.col("delivered_rows"), F.lit(0).cast("bigint")).alias("delivered_rows"),
    )


# -- rankings through the product dimension ----------------------------------------


def _category_revenue(fact: DataFrame, dim_product: DataFrame, by_month: bool = False) -> DataFrame:
    keys = ["year", "month"] if by_month else []
    rows = fact.select("product_id", "price", *_year_month()) if by_month else fact
    per_product = rows.groupBy("product_id", *keys).agg(money_sum("price").alias("_rev"))
    categories = dim_product.select("product_id", "product_category_name")
    return (
        per_product.join(categories, "product_id", "left")
        .groupBy(*keys, "product_category_name")
        .agg(to_amount(partial_sum("_rev")).alias("revenue"))
    )


def _ranking():
    return [F.col("revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last()]


def top_categories(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest revenue, ranked 1..k.

    Ties in revenue go to the category name, ascending, with NULL after named
    categories. The ordered limit runs as a top-k per partition and a final
    merge of at most k rows per partition.
    """
    ranked = _category_revenue(fact, dim_product).orderBy(*_ranking()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(*_ranking())).alias("rank"),
        "product_category_name",
        "revenue",
    )


def top_categories_by_month(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue categories within each calendar month."""
    monthly = _category_revenue(fact, dim_product, by_month=True)
    within_month = Window.partitionBy("year", "month").orderBy(*_ranking())
    return (
        monthly.withColumn("rank", F.row_number().over(within_month))
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "product_category_name", "revenue")
    )


# -- through the calendar dimension --------------------------------------------------


def quarterly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and item rows per (year, quarter) of calendar days."""
    return on_calendar(fact, dim_date).groupBy("year", "quarter").agg(
        _revenue(), F.count(F.lit(1)).alias("item_rows")
    )


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per weekday name of the calendar."""
    return on_calendar(fact, dim_date).groupBy("day_name").agg(
        _revenue(),
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"),
    )


# -- payments --------------------------------------------------------------------------


def payment_totals_by_type(stg_payments: DataFrame) -> DataFrame:
    """Rows, amount, mean instalments and distinct orders per payment type."""
    return stg_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        _revenue("payment_value", "total_value"),
        F.avg("payment_installments").alias("avg_installments"),
        F.count_distinct("order_id").alias("order_count"),
    )


# -- further analysis of the same marts ----------------------------------------------


def join_states(rows: DataFrame, dim_customer: DataFrame, *spread_by: str) -> DataFrame:
    """``rows`` with each distinct state of their customer_id, NULL for unknown ids.

    NULL ids are spread by a hash of ``spread_by`` instead of meeting in one task.
    """
    states = dim_customer.select(F.col("customer_id").alias("_key"), "customer_state").distinct()
    keyed = rows.withColumn("_key", spread_null_key("customer_id", *spread_by))
    return keyed.join(states, "_key", "left").drop("_key")


def payment_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per order: item charges (price + freight) against staged payments.

    Each item of an existing order is charged once, however often the order's
    row is repeated. Both sides are reduced to one row per order_id before the
    full outer join, so the join meets two aggregates already partitioned on
    its key. status is 'matched', 'overpaid' or 'underpaid' by the exact
    difference, 'unpaid' for orders without payment rows, 'unknown' when an
    item's price or freight is missing or the payment rows carry no amount,
    and 'no_items' for payments of orders without items.
    """
    amount = money("price") + money("freight_value")
    charged = (
        stg_order_items.join(stg_orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.when(F.count(amount) == F.count(F.lit(1)), F.sum(amount)).alias("_charged"), F.lit(1).alias("_items"))
    )
    paid = stg_payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("_paid"), F.count(F.lit(1)).alias("_payments")
    )
    both = charged.join(paid, "order_id", "full")
    difference = F.col("_paid") - F.col("_charged")
    status = (
        F.when(F.col("_items").isNull(), F.lit("no_items"))
        .when(F.col("_payments").isNull(), F.lit("unpaid"))
        .when(F.col("_paid").isNull() | F.col("_charged").isNull(), F.lit("unknown"))
        .when(difference > 0, F.lit("overpaid"))
        .when(difference < 0, F.lit("underpaid"))
        .otherwise(F.lit("matched"))
    )
    return both.select(
        "order_id",
        to_amount("_charged").alias("charged"),
        to_amount("_paid").alias("paid"),
        to_amount(difference).alias("difference"),
        status.alias("status"),
    )


def late_delivery_rate_by_state(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered and late orders per customer state and purchase month.

    An order is late when its delivery date is after its promised date.
    Repeated order rows count once. Orders are first counted per customer_id,
    then joined to the states of that id (unmatched ids under a NULL state).
    """
    delivered = stg_orders.where(F.col("delivered_ts").isNotNull()).dropDuplicates(["order_id"])
    late = F.col("delivered_ts").cast("date") > F.col("estimated_delivery_ts").cast("date")
    per_customer = delivered.groupBy(
        "customer_id",
        F.year("purchase_ts").alias("year"),
        F.month("purchase_ts").alias("month"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(late, 1)).alias("_late"))
    totals = (
        join_states(per_customer, dim_customer, "year", "month", "_n")
        .groupBy("customer_state", "year", "month")
        .agg(F.sum("_n").alias("delivered_orders"), F.sum("_late").alias("late_orders"))
    )
    return totals.select(
        "customer_state",
        "year",
        "month",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
    )


def repeat_customer_share(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per month of a person's first purchase: new persons and those who ordered again.

    A person is a customer_unique_id; orders reach it through every customer
    row of their customer_id. Orders of ids without a person are left out.
    """
    people = dim_customer.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id").distinct()
    orders = stg_orders.select("order_id", "customer_id", "purchase_ts").join(people, "customer_id", "inner")
    per_person = orders.groupBy("customer_unique_id").agg(
        F.min("purchase_ts").alias("_first"), F.count_distinct("order_id").alias("_orders")
    )
    cohorts = per_person.where(F.col("_first").isNotNull()).groupBy(
        F.year("_first").alias("year"), F.month("_first").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count(F.when(F.col("_orders") > 1, 1)).alias("repeat_customers"),
    )
    return cohorts.withColumn("repeat_share", F.col("repeat_customers") / F.col("new_customers"))


def seller_state_revenue(fact: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct sellers by the seller's state.

    Sellers are taken from the loaded sellers table (non-NULL ids, distinct
    (seller_id, seller_state) pairs, so a seller listed with two states counts
    in both). The fact is first reduced to one row per seller, so the seller
    holding a tenth of all items is a single row before the join.
    """
    per_seller = fact.groupBy("seller_id").agg(
        money_sum("price").alias("_rev"), F.count(F.lit(1)).alias("_items")
    )
    sellers = raw_sellers.where(F.col("seller_id").isNotNull()).select("seller_id", "seller_state").distinct()
    return (
        per_seller.join(sellers, "seller_id", "left")
        .groupBy("seller_state")
        .agg(
            to_amount(partial_sum("_rev")).alias("revenue"),
            F.sum("_items").alias("item_rows"),
            F.count_distinct("seller_id").alias("sellers"),
        )
    )


def freight_share_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, freight and freight as a share of revenue per category and month.

    Joined to the product dimension as the category ranking is (unmatched
    products under a NULL category, each matching product row counted); the
    fact is first reduced to one row per (product, month).
    """
    per_product = fact.groupBy("product_id", *_year_month()).agg(
        money_sum("price").alias("_rev"), money_sum("freight_value").alias("_freight")
    )
    categories = dim_product.select("product_id", "product_category_name")
    totals = (
        per_product.join(categories, "product_id", "left")
        .groupBy("product_category_name", "year", "month")
        .agg(partial_sum("_rev").alias("_rev"), partial_sum("_freight").alias("_freight"))
    )
    return totals.select(
        "product_category_name",
        "year",
        "month",
        to_amount("_rev").alias("revenue"),
        to_amount("_freight").alias("freight"),
        (to_amount("_freight") / F.when(F.col("_rev") != 0, to_amount("_rev"))).alias("freight_share"),
    )


def payment_type_by_state(stg_payments: DataFrame, stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Payment rows and amount per customer state and payment type.

    Payments reach a state through their order's customer_id (distinct
    order/customer pairs of the staged orders) and every customer row of that
    id, each state once; payments of unknown orders or customers fall under a
    NULL state.
    Payments are first reduced to one row per (order, type).
    """
    per_order = stg_payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_rows"), money_sum("payment_value").alias("_value")
    )
    owners = stg_orders.select("order_id", "customer_id").distinct()
    totals = (
        join_states(per_order.join(owners, "order_id", "left"), dim_customer, "order_id", "payment_type")
        .groupBy("customer_state", "payment_type")
        .agg(F.sum("_rows").alias("payment_rows"), partial_sum("_value").alias("_value"))
    )
    return totals.select("customer_state", "payment_type", "payment_rows", to_amount("_value").alias("total_value"))


def seller_handover(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, and those handed over after their limit.

    Reads the raw layer, since staging drops both the carrier date and the
    shipping limit. Items join their order on order_id, once however often its
    row is repeated (rows without an order id never join); an item counts when both times are known and is late when
    the order reached the carrier after the item's shipping limit. Counts
    aggregate map-side, so the seller holding a tenth of all items costs one
    partial row per task.
    """
    orders = (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_delivered_carrier_date").alias("_handed"))
    )
    items = raw_order_items.where(F.col("order_id").isNotNull()).select(
        "order_id", "seller_id", F.col("shipping_limit_date").alias("_limit")
    )
    timed = items.join(orders, "order_id", "inner").where(
        F.col("_handed").isNotNull() & F.col("_limit").isNotNull()
    )
    counts = timed.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_items"),
        F.count(F.when(F.col("_handed") > F.col("_limit"), 1)).alias("late_items"),
    )
    return counts.withColumn("late_share", F.col("late_items") / F.col("handed_items"))
