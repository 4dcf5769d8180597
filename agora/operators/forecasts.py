"""Forecast of purchases per category and hour from their daily and weekly rhythm.

The forecast is a product of three things learned from the recent past:

* the category's mean number of purchases per hour,
* how its purchases spread over the hours of the day; a category with few
  purchases mostly takes over the spread of all of them,
* how busy the weekday is, for all categories together.

Events are reduced to counts per category and hour at once, so everything after
the first aggregate is as small as the number of categories and hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.components import RoundStore

HORIZON_HOURS = 168

# Purchases' worth of trust in what all categories, or all weekdays, have in common.
SHARED_SPREAD = 500
SHARED_WEEKDAY = 200


def hourly_purchases(events: DataFrame) -> DataFrame:
    """Distinct purchases per ``product_cat`` and hour ``at``; hours without any have no row."""
    bought = events.where(
        (F.col("action_type") == S.ACTION_PURCHASE) & F.col("timestamp").isNotNull() & F.col("product_cat").isNotNull()
    )
    return bought.select(*S.EVENT_FIELDS).distinct().groupBy("product_cat", F.date_trunc("hour", "timestamp").alias("at")).agg(F.count(F.lit(1)).alias("purchases"))


def _hours(table: DataFrame, first: dt.datetime, count: int) -> DataFrame:
    """``count`` hours from ``first`` on, with weekday and hour of the day."""
    start = F.lit(first)
    at = F.explode(F.sequence(start, start + F.make_interval(hours=F.lit(count - 1)), F.expr("INTERVAL 1 HOUR"))).alias("at")
    return _with_rhythm(table.sparkSession.range(1).select(at))


def _with_rhythm(table: DataFrame) -> DataFrame:
    return table.withColumn("weekday", F.weekday("at")).withColumn("hour", F.hour("at"))


def demand_forecast(events: DataFrame, weeks: int = 8) -> DataFrame:
    """``expected_purchases`` of each category in each of the 168 hours after the latest event.

    Learns from the last ``weeks`` weeks. The few purchases far outside the bulk
    of the history (late or wrongly dated ones) do not stretch the time over
    which means are taken. Every category with a purchase gets its 168 rows.
    """
    counts = RoundStore(events.sparkSession, "hourly-purchases").put(hourly_purchases(events))
    latest = events.agg(F.max(F.date_trunc("hour", "timestamp"))).first()[0]
    edges = counts.agg(F.percentile(F.unix_timestamp("at"), F.array(F.lit(0.001), F.lit(0.999)), F.col("purchases"))).first()[0]
    if latest is None or edges is None:
        return counts.select("product_cat", F.col("at").alias("hour_start"), F.col("purchases").cast("double").alias("expected_purchases"))
    end = int(edges[1]) // 3600
    begin = max(int(edges[0]) // 3600, end + 1 - weeks * HORIZON_HOURS)
    covered = max(24, end + 1 - begin)  # less than a day says nothing about its other hours
    first = F.timestamp_seconds(F.lit(begin * 3600))
    recent = _with_rhythm(counts.where((F.col("at") >= first) & (F.col("at") <= F.timestamp_seconds(F.lit(end * 3600)))))
    total = recent.agg(F.sum("purchases")).first()[0]

    by_hour = recent.groupBy("hour").agg((F.sum("purchases") / total).alias("usual"))
    own = recent.groupBy("product_cat", "hour").agg(F.sum("purchases").alias("in_hour"))
    means = recent.groupBy("product_cat").agg(F.sum("purchases").alias("bought"))
    past = events.sparkSession.range(begin, begin + covered).select(F.timestamp_seconds(F.col("id") * 3600).alias("at"))
    expected = _with_rhythm(past).groupBy("weekday").agg((F.count(F.lit(1)) * total / covered).alias("even"))
    busy = expected.join(recent.groupBy("weekday").agg(F.sum("purchases").alias("bought_then")), on="weekday", how="left").select(
        "weekday", ((F.coalesce("bought_then", F.lit(0)) + SHARED_WEEKDAY) / (F.col("even") + SHARED_WEEKDAY)).alias("busy")
    )

    coming = _hours(events, latest + dt.timedelta(hours=1), HORIZON_HOURS).join(by_hour, on="hour", how="left").join(busy, on="weekday", how="left")
    categories = counts.select("product_cat").distinct().join(means, on="product_cat", how="left")
    rows = categories.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(own, on=["product_cat", "hour"], how="left")
    known = lambda name, default=0.0: F.coalesce(name, F.lit(default))
    spread = (known("in_hour") + SHARED_SPREAD * known("usual")) / (known("bought") + SHARED_SPREAD)
    return rows.join(coming, on="hour").select(
        "product_cat",
        F.col("at").alias("hour_start"),
        (known("bought") / covered * 24 * spread * known("busy", 1.0)).alias("expected_purchases"),
    )
