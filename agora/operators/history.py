"""Whole-history activity reports: funnels and daily KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.graph import graph_stats


def product_action_counts(events: DataFrame) -> DataFrame:
    """Events per (product, action) over the whole history, null timestamps included."""
    return events.groupBy("product_id", "action_type").agg(F.count(F.lit(1)).alias("event_count"))


def daily_graph_stats(events: DataFrame) -> DataFrame:
    """Graph KPIs per UTC calendar day, over rows with a timestamp."""
    dated = events.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    return graph_stats(dated, "day").select(
        "day",
        F.col("total_active_interactions").alias("interactions"),
        "active_users_count",
        "active_sellers_count",
        "active_products_count",
        "distinct_users",
    )


def _funnel(action: F.Column) -> list[F.Column]:
    return [
        F.count_if(action == F.lit(S.ACTION_LIKE)).alias("likes"),
        F.count_if(action == F.lit(S.ACTION_INTENT)).alias("intents"),
        F.count_if(action == F.lit(S.ACTION_PURCHASE)).alias("purchases"),
    ]


def seller_funnel(events: DataFrame) -> DataFrame:
    """Per seller: likes, intents and purchases of its offers, other actions, products and sales value.

    Actions compare exactly (unknown, mis-cased or null ones count as
    other); the sales value sums the non-null prices of purchases.
    """
    action = F.col("action_type")
    is_purchase = action == F.lit(S.ACTION_PURCHASE)
    return events.groupBy("seller_id").agg(
        *_funnel(action),
        F.count_if(~F.coalesce(action.isin(*S.ACTIONS), F.lit(False))).alias("other_actions"),
        F.count_distinct("product_id").alias("products"),
        F.sum(F.when(is_purchase, F.col("price"))).alias("sales_value"),
    )


def category_daily_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day and product category: likes, intents, purchases and the two conversion rates.

    ``intent_rate`` is intents per like and ``purchase_rate`` purchases per
    intent, null when the denominator is 0. Rows without a timestamp are
    ignored; a null category is one group.
    """
    counted = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "product_cat")
        .agg(*_funnel(F.col("action_type")))
    )
    return counted.select(
        "day",
        "product_cat",
        "likes",
        "intents",
        "purchases",
        F.when(F.col("likes") > 0, F.col("intents") / F.col("likes")).alias("intent_rate"),
        F.when(F.col("intents") > 0, F.col("purchases") / F.col("intents")).alias("purchase_rate"),
    )


def repeat_purchases(events: DataFrame) -> DataFrame:
    """Users who bought a product at least twice, with the time between first and last purchase.

    A purchase is a distinct (product, user, time), so a double submission
    does not make a repeat purchase.
    """
    bought = events.where((F.col("action_type") == S.ACTION_PURCHASE) & F.col("timestamp").isNotNull())
    known = bought.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    return (
        known.select("product_id", "user_id", "timestamp")
        .distinct()
        .groupBy("product_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.min("timestamp").alias("first_purchase"),
            F.max("timestamp").alias("last_purchase"),
        )
        .where(F.col("purchases") >= 2)
        .withColumn("seconds_between", _seconds("first_purchase", "last_purchase"))
    )


def _seconds(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def seller_share_daily(events: DataFrame) -> DataFrame:
    """Each seller's part of the purchases and purchase value of a UTC day and product category.

    Events equal in all eight fields count once; a price that is not a finite
    number above zero adds no value.
    """
    price = F.col("price")
    counted = F.when((price > 0) & (price < float("inf")) & ~F.isnan(price), price).otherwise(0.0)
    per_seller = (
        events.where((F.col("action_type") == S.ACTION_PURCHASE) & F.col("timestamp").isNotNull())
        .select(*S.EVENT_FIELDS)
        .distinct()
        .groupBy(F.to_date("timestamp").alias("day"), "product_cat", "seller_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(counted).alias("purchase_value"))
    )
    market = Window.partitionBy("day", "product_cat")
    value = F.sum("purchase_value").over(market)
    return per_seller.select(
        "*",
        (F.col("purchases") / F.sum("purchases").over(market)).alias("purchase_share"),
        F.when(value > 0, F.col("purchase_value") / value).alias("value_share"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per week of first activity and week since, the users of the cohort who are active again."""
    known = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    weeks = known.select("user_id", F.date_trunc("week", "timestamp").cast("date").alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (
        weeks.join(first, on="user_id")
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # In its own week every user of a cohort is active.
    cohort = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "weeks_since", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention")
    )


def intent_outcomes(events: DataFrame) -> DataFrame:
    """For every intent to buy, whether a like came before and when the purchase followed."""
    known = events.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("action_type").isin(*S.ACTIONS)
    )
    steps = known.select("user_id", "product_id", "timestamp", "action_type").distinct()
    in_time = Window.partitionBy("user_id", "product_id").orderBy("timestamp")
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    bought_at = F.when(F.col("action_type") == S.ACTION_PURCHASE, F.col("timestamp"))
    return (
        steps.withColumn("liked_before", F.max(F.col("action_type") == S.ACTION_LIKE).over(so_far))
        .withColumn("purchase_time", F.min(bought_at).over(from_now))
        .where(F.col("action_type") == S.ACTION_INTENT)
        .select(
            "user_id", "product_id", F.col("timestamp").alias("intent_time"), "liked_before", "purchase_time",
            _seconds("timestamp", "purchase_time").alias("seconds_to_purchase"),
        )
    )
