"""Hours in which an action was far from its usual level.

What is usual follows the week: the median of all hours with the same weekday
and time of day. Outages and bursts leave a median alone. A lasting change of
demand should not raise an alarm for ever, so the median is scaled by the level
of the days around, itself a running median that a few odd days cannot move.

Counts are compared after a square-root transform, which gives small and large
counts the same noise. Activity that varies more than chance widens the bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S

# Days on each side that make up the level of a day.
LEVEL_DAYS = 3


def hourly_grid(events: DataFrame, busy_share: float = 0.1) -> DataFrame:
    """Events per hour and action, empty hours included.

    The grid runs over the UTC days from the first to the last one that has at
    least ``busy_share`` of the busiest day's events, which leaves out the few
    events with a wrong clock.
    """
    hour = F.date_trunc("hour", "timestamp").alias("window_start")
    counted = (
        events.where(F.col("timestamp").isNotNull() & F.col("action_type").isin(*S.ACTIONS))
        .groupBy(hour, "action_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    by_day = counted.groupBy(F.to_date("window_start").alias("day")).agg(F.sum("event_count").alias("rows"))
    busiest = by_day.agg(F.max("rows").alias("most"))
    days = by_day.join(F.broadcast(busiest), F.col("rows") >= busy_share * F.col("most"))  # one row
    hours = F.sequence(F.min("day").cast("timestamp"), F.max("day").cast("timestamp") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    grid = days.agg(hours.alias("hours")).select(F.explode("hours").alias("window_start")).select(
        "window_start", F.explode(F.array(*[F.lit(action) for action in S.ACTIONS])).alias("action_type")
    )
    return grid.join(counted, on=["window_start", "action_type"], how="left").fillna(0, ["event_count"])


def _steady(count: Column) -> Column:
    """Square-root transform under which the noise of a count is about 1."""
    return 2 * F.sqrt(count + 0.375)


def action_anomalies(events: DataFrame, limit: float = 6.0, tolerance: float = 0.1, extreme: float = 5.0) -> DataFrame:
    """Every hour and action with its count, the usual level and whether the count is far from it.

    An hour is anomalous if it lies more than ``limit`` times the usual
    variation from the expected count, or ``extreme`` times above or below the
    median of its weekday and time of day; never within ``tolerance`` of that
    median, and never where chance alone explains the distance.
    """
    same_hour = Window.partitionBy("action_type", F.weekday("window_start"), F.hour("window_start"))
    usual = hourly_grid(events).withColumn("_usual", F.median("event_count").over(same_hour))

    day = F.to_date("window_start").alias("_day")
    around = Window.partitionBy("action_type").orderBy("_day").rowsBetween(-LEVEL_DAYS, LEVEL_DAYS)
    level = F.when(F.sum("_usual") > 0, F.sum("event_count") / F.sum("_usual")).otherwise(1.0)
    nearby = F.array_sort(F.collect_list("_level").over(around))
    levels = usual.groupBy("action_type", day).agg(level.alias("_level")).select(
        "action_type", "_day", F.get(nearby, F.floor(F.size(nearby) / 2).cast("int")).alias("_level")
    )
    leveled = usual.withColumn("_day", day).join(levels, on=["action_type", "_day"]).withColumn(
        "expected_count", F.col("_usual") * F.col("_level")
    )

    count, median = F.col("event_count"), F.col("_usual")
    apart = leveled.withColumn("_apart", F.abs(_steady(count) - _steady(F.col("expected_count"))))
    # 1.4826 medians of the distance are a standard deviation of normal noise.
    variation = F.greatest(F.lit(1.0), 1.4826 * F.median("_apart").over(Window.partitionBy("action_type")))
    from_median = F.abs(_steady(count) - _steady(median))
    far_off = ((count >= extreme * median) | (extreme * count <= median)) & (from_median > limit)
    near = F.abs(count - median) <= tolerance * median
    return apart.withColumn("_variation", variation).select(
        "window_start", "action_type", "event_count", "expected_count",
        (~near & (far_off | (F.col("_apart") > limit * F.col("_variation")))).alias("anomalous"),
    )
