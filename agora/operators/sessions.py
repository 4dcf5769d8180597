"""User sessions: runs of a user's events separated by less than an inactivity gap.

Sessions are cut in two levels so that a user with a large share of all
events never lands in a single task:

1. Events are bucketed by user and time bucket (an hour by default) and cut
   into session fragments with Spark's ``session_window`` aggregation; the
   buckets of one user are processed in parallel.
2. Fragments are stitched per user with a gaps-and-islands pass: a fragment
   starts a new session when it begins at least ``gap`` after the previous
   fragment's last event. A user has at most a few fragments per active
   bucket, so this pass is bounded by time, not by the number of events.

Both levels use the same rule (a gap of at least ``gap`` starts a new
session), so the result equals sessionising each user's whole timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import duration_micros, interval


def session_fragments(events: DataFrame, gap: str = "30 minutes", bucket: str = "1 hour") -> DataFrame:
    """Sessions cut inside each (user, time bucket): first and last event, events, purchases."""
    bucket_us = duration_micros(bucket)
    timed = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id",
        "timestamp",
        F.floor(F.unix_micros("timestamp") / F.lit(bucket_us)).alias("bucket"),
        (F.col("action_type") == F.lit(S.ACTION_PURCHASE)).alias("is_purchase"),
    )
    return timed.groupBy("user_id", "bucket", F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_purchase")).alias("purchases"),
    ).drop("session_window")


def sessions(events: DataFrame, gap: str = "30 minutes", bucket: str = "1 hour") -> DataFrame:
    """One row per user session: start, end (last event), events, purchases and whether it converted."""
    fragments = session_fragments(events, gap, bucket)
    by_user = Window.partitionBy("user_id").orderBy("first_event", "last_event")
    previous_end = F.lag("last_event").over(by_user)
    starts = fragments.withColumn(
        "_new", F.when(previous_end.isNull() | (F.col("first_event") >= previous_end + interval(gap)), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("user_id", "_session")
        .agg(
            F.min("first_event").alias("session_start"),
            F.max("last_event").alias("session_end"),
            F.sum("events").cast("long").alias("events"),
            F.sum("purchases").cast("long").alias("purchases"),
        )
        .select("user_id", "session_start", "session_end", "events", "purchases",
                (F.col("purchases") > 0).alias("converted"))
    )
