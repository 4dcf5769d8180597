"""Groups of users who buy the same rare products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.components import RoundStore, component_labels


def buyer_links(events: DataFrame, max_buyers: int = 10, min_shared: int = 2) -> DataFrame:
    """Pairs of users who both bought at least ``min_shared`` products that at most ``max_buyers`` users bought.

    Popular products are dropped by their number of buyers before any buyers
    are gathered, so a product yields at most ``max_buyers`` users and their
    few pairs.
    """
    bought = (
        events.where((F.col("action_type") == S.ACTION_PURCHASE) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )
    rare = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers").between(2, max_buyers))
    groups = bought.join(rare.select("product_id"), on="product_id").groupBy("product_id").agg(F.array_sort(F.collect_list("user_id")).alias("users"))
    pairs = F.flatten(F.transform("users", lambda a, at: F.transform(
        F.slice("users", at + 2, F.size("users")), lambda b: F.struct(a.alias("src"), b.alias("dst")))))
    return groups.select(F.inline(pairs)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_shared)


def buyer_rings(events: DataFrame, max_buyers: int = 10, min_shared: int = 2) -> DataFrame:
    """Every linked user with the ring it belongs to.

    ``ring`` is the smallest user id that a chain of links reaches,
    ``ring_size`` its users and ``linked_users`` those linked directly.
    """
    links = RoundStore(events.sparkSession, "buyer-links").put(buyer_links(events, max_buyers, min_shared))
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("linked_users"))
    rings = component_labels(links)
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(linked, on="id").join(sizes, on="component").select(
        F.col("id").alias("user_id"), F.col("component").alias("ring"), "ring_size", "linked_users"
    )
