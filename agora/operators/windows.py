"""Event-time window counts of actions.

Windows are ``[start, start + size)`` with ``start`` a whole multiple of the
slide since the epoch (UTC). Spark expands each event into the
``size / slide`` windows that contain it and counts with a partial and final
hash aggregate, so the shuffle carries one row per (task, window, action).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import duration_micros, interval
from agora.operators.activity import latest_time_column
from agora.operators.graph import ranked


def action_counts(
    events: DataFrame, size: str = S.DEFAULT_WINDOW, slide: str | None = S.DEFAULT_SLIDE, *keys: str
) -> DataFrame:
    """Events per window and action; sliding when ``slide`` is shorter than ``size``."""
    win = F.window("timestamp", size, slide) if slide and slide != size else F.window("timestamp", size)
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(win.alias("window"), *keys, "action_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "action_type",
            "event_count",
        )
    )


def sliding_action_counts(
    events: DataFrame, size: str = S.DEFAULT_WINDOW, slide: str = S.DEFAULT_SLIDE
) -> DataFrame:
    """Events per action over windows of ``size`` sliding by ``slide``."""
    return action_counts(events, size, slide)


def tumbling_action_counts(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Events per action per tumbling window of ``size``."""
    return action_counts(events, size, None)


def latest_windows(
    events: DataFrame, n: int = 5, size: str = S.DEFAULT_WINDOW, slide: str = S.DEFAULT_SLIDE
) -> DataFrame:
    """The ``n`` most recent (window, action) rows, latest start first, then action.

    The ``size / slide`` latest window starts all contain the newest event,
    so when ``n`` is at most that many, every wanted row comes from events
    within ``n`` slides of the newest one. Those events are selected first
    (a bound Spark pushes into the scan), which keeps the job proportional
    to the recent data instead of the whole history.
    """
    source = events
    if n <= duration_micros(size) // duration_micros(slide):
        bound = latest_time_column(events) - interval(f"{n * duration_micros(slide)} microseconds")
        source = events.where(F.col("timestamp") >= bound)
    counts = sliding_action_counts(source, size, slide)
    order = [F.desc_nulls_last("window_start"), F.asc_nulls_last("action_type")]
    return ranked(counts, order, n).select(
        F.col("rank").cast("int"), "window_start", "window_end", "action_type", "event_count"
    )
