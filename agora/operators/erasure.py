"""Erasing users from events and from published graph snapshots.

A user is recognised with or without spaces around the id. Snapshots lose the
user's vertices and edges, and what was counted from them is corrected: the
degrees of the vertices at the other ends, and the totals. A null id is nobody's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S

# Count in a snapshot's stats -> type of the vertices it counts.
COUNTED_TYPES = {"active_users_count": "User", "active_sellers_count": "Seller", "active_products_count": "Product"}


def is_one_of(user_id: Column, user_ids: Sequence[str]) -> Column:
    """Whether an id is one of ``user_ids`` once spaces around it are removed; never null."""
    return F.coalesce(F.trim(user_id).isin(list(user_ids)), F.lit(False))


def erase_from_events(events: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Events of everyone else, events without a user included."""
    return events.where(~is_one_of(F.col("user_id"), user_ids))


def _corrected_vertices(touched: DataFrame) -> DataFrame:
    """Vertices of the snapshots that lose edges, with the degrees that remain, in their old order."""
    ends = F.array(
        F.struct(F.col("edge.dst").alias("id"), F.lit(1).alias("lost_in"), F.lit(0).alias("lost_out")),
        F.struct(F.col("edge.src").alias("id"), F.lit(0).alias("lost_in"), F.lit(1).alias("lost_out")),
    )
    lost = (
        touched.select("snapshot_id", F.explode("_lost").alias("edge"))
        .select("snapshot_id", F.inline(ends))
        .groupBy("snapshot_id", "id")
        .agg(F.sum("lost_in").alias("lost_in"), F.sum("lost_out").alias("lost_out"))
    )
    left = touched.select("snapshot_id", F.posexplode("vertices").alias("at", "v")).withColumn("id", F.col("v.id"))
    fall = {"in": F.coalesce("lost_in", F.lit(0)), "out": F.coalesce("lost_out", F.lit(0))}
    fall["degree"] = fall["in"] + fall["out"]
    corrected = F.col("v")
    for name, lost_edges in fall.items():
        corrected = corrected.withField(name, F.col("v")[name] - lost_edges)
    return (
        left.join(lost, on=["snapshot_id", "id"], how="left")
        .groupBy("snapshot_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", corrected.alias("v")))).alias("kept"))
        .select("snapshot_id", F.transform("kept", lambda x: x["v"]).alias("_corrected"))
    )


def erase_from_snapshots(snapshots: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Snapshots without the vertices and edges of these users, with degrees and stats corrected.

    ``snapshot_id`` must be unique. Columns, their order and the order of
    vertices and edges stay. Only snapshots that lose edges have their vertices
    joined with what they lost; a snapshot without these users stays as it is.
    """
    gone = lambda v: is_one_of(v["id"], user_ids)
    cut = lambda e: is_one_of(e["src"], user_ids) | is_one_of(e["dst"], user_ids)
    lost_of = lambda kind: lambda v: gone(v) & v["type"].eqNullSafe(kind)
    stats = F.col("stats")
    interactions = F.filter("_lost", lambda e: ~e["relationship"].eqNullSafe(S.RELATION_OFFER))
    stats = stats.withField("total_active_interactions", F.col("stats.total_active_interactions") - F.size(interactions))
    for name, kind in COUNTED_TYPES.items():
        stats = stats.withField(name, F.col("stats")[name] - F.size(F.filter("vertices", lost_of(kind))))
    cleaned = (
        snapshots.withColumn("_lost", F.filter("edges", cut))
        .withColumn("stats", stats)
        .withColumn("vertices", F.filter("vertices", lambda v: ~gone(v)))
        .withColumn("edges", F.filter("edges", lambda e: ~cut(e)))
    )
    corrected = _corrected_vertices(cleaned.where(F.size("_lost") > 0))
    return (
        cleaned.join(corrected, on="snapshot_id", how="left")
        .withColumn("vertices", F.coalesce("_corrected", "vertices"))
        .select(*snapshots.columns)
    )
