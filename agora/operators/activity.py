"""The active set: events within a horizon of the latest event time.

The horizon follows event time, not the clock: with ``M`` the greatest
non-null timestamp, a row is active when ``timestamp >= M - horizon``
(inclusive to the microsecond). Null times are never active.

``M`` is computed first, by one aggregate over the timestamp column alone,
and brought back as an exact microsecond count. The bound then enters the
plan as a literal, which Catalyst folds and pushes into the Parquet scan
(``PushedFilters``): row groups wholly older than the horizon are skipped,
so a short horizon over a long history reads little more than the recent
data. (A scalar subquery would be evaluated once per scan that uses it and
would only filter rows after decoding them.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import horizon_start


def latest_time_micros(events: DataFrame, ts: str = "timestamp") -> int | None:
    """The greatest non-null event time in microseconds since the epoch, or None."""
    return events.agg(F.unix_micros(F.max(F.col(ts).cast("timestamp")))).first()[0]


def time_literal(micros: int | None) -> Column:
    """A timestamp literal from microseconds since the epoch (null for None)."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def latest_time_column(events: DataFrame, ts: str = "timestamp") -> Column:
    """The greatest non-null event time as a timestamp literal (a null literal if none)."""
    return time_literal(latest_time_micros(events, ts))


def latest_event_time(events: DataFrame, horizon: str = S.DEFAULT_HORIZON) -> DataFrame:
    """One row: the latest event time and the start of the horizon it implies."""
    return events.agg(F.max("timestamp").alias("latest_time")).select(
        "latest_time", horizon_start(F.col("latest_time"), horizon).alias("horizon_start")
    )


def active_events(events: DataFrame, horizon: str = S.DEFAULT_HORIZON, ts: str = "timestamp") -> DataFrame:
    """Rows with ``ts >= max(ts) - horizon``; all columns unchanged, repeats kept."""
    bound = horizon_start(latest_time_column(events, ts), horizon)
    return events.where(F.col(ts) >= bound)


def has_active_events(events: DataFrame) -> bool:
    """True when some row has a timestamp: the guard before publishing a graph."""
    return not events.where(F.col("timestamp").isNotNull()).isEmpty()


def event_count(events: DataFrame, horizon: str = S.DEFAULT_HORIZON) -> DataFrame:
    """One row: all rows, and rows in the active set, in a single scan."""
    bound = horizon_start(latest_time_column(events), horizon)
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("timestamp") >= bound).alias("active_rows"),
    )


def batch_has_events(events: DataFrame, batch_col: str = "file_name") -> DataFrame:
    """Per arriving file: its rows, its timed rows and whether it holds any timed event."""
    return events.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("timestamp").alias("timed_rows"),
    ).withColumn("has_events", F.col("timed_rows") > 0)
