"""Daily price summaries that answer for any range of days without the events.

A summary holds the count, the extremes and a quantile sketch (KLL) of the
prices of one UTC day and product category. Sketches merge without losing
accuracy, so a range of days costs a few small rows per day however many events
it had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.prices import real_price

# Items kept per sketch level: a rank error of about 0.7 %.
SKETCH_ITEMS = 400

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_price_summaries(events: DataFrame) -> DataFrame:
    """``day``, ``product_cat``, ``prices``, ``min_price``, ``max_price`` and ``sketch``; repeated events all count."""
    priced = events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("day"), "product_cat", real_price(F.col("price")).alias("price")
    )
    return priced.where(F.col("price").isNotNull()).groupBy("day", "product_cat").agg(
        F.count(F.lit(1)).alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.kll_sketch_agg_double("price", SKETCH_ITEMS).alias("sketch"),
    )


def price_distribution(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Count, extremes and quantiles of the prices per category from ``first_day`` to ``last_day``, both included."""
    chosen = summaries
    if first_day is not None:
        chosen = chosen.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        chosen = chosen.where(F.col("day") <= F.lit(last_day))
    merged = chosen.groupBy("product_cat").agg(
        F.sum("prices").alias("prices"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("product_cat", "prices", "min_price", *quantiles, "max_price")
