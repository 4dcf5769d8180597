"""Marketplace events derived from the shared retail tables.

Two bindings give the graph operators larger or differently shaped inputs:

* the click stream (``events`` joined to ``part``): page views, clicks and
  purchases of parts, with a city per event and category, seller and price
  fixed per part;
* order lines (``lineitem`` joined to ``orders``, ``customer``, ``nation`` and
  ``part``): many sellers per product, one event per order line.

Both return the eight event fields with UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S

# Click-stream event types that map to marketplace actions: a view is a like,
# a click an intent to buy and a purchase a purchase.
CLICK_ACTIONS = {"view": S.ACTION_LIKE, "click": S.ACTION_INTENT, "purchase": S.ACTION_PURCHASE}

# Order-line return flags spread over the three actions: R is a like, N an
# intent, anything else a purchase.
RETURN_FLAG_ACTIONS = {"R": S.ACTION_LIKE, "N": S.ACTION_INTENT}


def click_stream_events(events: DataFrame, part: DataFrame) -> DataFrame:
    """Stand-in marketplace events from the click stream and the part table."""
    mapping = F.create_map(*[F.lit(x) for kv in CLICK_ACTIONS.items() for x in kv])
    clicks = events.where(F.col("event_type").isin(*CLICK_ACTIONS)).select(
        "event_id",
        "ts",
        "user_id",
        "event_type",
        F.get_json_object("props", "$.k").try_cast("bigint").alias("k"),
    )
    parts = part.select("p_partkey", "p_type", "p_retailprice")
    joined = clicks.join(parts, clicks["k"] == parts["p_partkey"], "inner")
    return joined.select(
        F.col("ts").cast("timestamp").alias("timestamp"),
        F.concat(F.lit(S.USER_ID_PREFIX), F.col("user_id").cast("string")).alias("user_id"),
        F.concat(F.lit("city_"), (F.col("event_id") % 8).cast("string")).alias("user_city"),
        F.concat(F.lit(S.PRODUCT_ID_PREFIX), F.col("p_partkey").cast("string")).alias("product_id"),
        F.col("p_type").alias("product_cat"),
        F.concat(F.lit(S.SELLER_ID_PREFIX), (F.col("p_partkey") % 10).cast("string")).alias("seller_id"),
        mapping[F.col("event_type")].alias("action_type"),
        F.col("p_retailprice").cast("double").alias("price"),
    )


def order_line_events(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, part: DataFrame
) -> DataFrame:
    """Stand-in marketplace events, one per order line, with many sellers per product."""
    li = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_returnflag")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    c = customer.select("c_custkey", "c_nationkey")
    n = nation.select("n_nationkey", "n_name")
    p = part.select("p_partkey", "p_type", "p_retailprice")
    joined = (
        li.join(o, li["l_orderkey"] == o["o_orderkey"])
        .join(c, F.col("o_custkey") == c["c_custkey"])
        .join(n, F.col("c_nationkey") == n["n_nationkey"])
        .join(p, F.col("l_partkey") == p["p_partkey"])
    )
    action = F.coalesce(
        F.create_map(*[F.lit(x) for kv in RETURN_FLAG_ACTIONS.items() for x in kv])[F.col("l_returnflag")],
        F.lit(S.ACTION_PURCHASE),
    )
    return joined.select(
        F.col("o_orderdate").cast("timestamp").alias("timestamp"),
        F.concat(F.lit(S.USER_ID_PREFIX), F.col("o_custkey").cast("string")).alias("user_id"),
        F.col("n_name").alias("user_city"),
        F.concat(F.lit(S.PRODUCT_ID_PREFIX), F.col("l_partkey").cast("string")).alias("product_id"),
        F.col("p_type").alias("product_cat"),
        F.concat(F.lit(S.SELLER_ID_PREFIX), F.col("l_suppkey").cast("string")).alias("seller_id"),
        action.alias("action_type"),
        F.col("p_retailprice").cast("double").alias("price"),
    )
