"""Unusual hours in made-up activity with a weekly rhythm, outages, a burst and a lasting change."""

from __future__ import annotations

import datetime as dt
import os
import random
from statistics import median

from pyspark.sql import functions as F

from agora.operators.anomalies import action_anomalies, hourly_grid

START = dt.datetime(2024, 1, 1)
OUTAGE, BURST, DOUBLED = 24 * 9 + 12, 24 * 16 + 3, 24 * 28


def _activity(spark):
    rng = random.Random(1)
    rows = []
    for hour in range(24 * 42):
        usual = 400 if 8 <= hour % 24 < 20 else 60
        usual *= 2 if hour >= DOUBLED else 1
        n = int(rng.gauss(usual, usual**0.5))
        n = 10 if hour == OUTAGE else 900 if hour == BURST else n
        rows.append((START + dt.timedelta(hours=hour), "AIME", n))
    rows += [(START - dt.timedelta(days=40), "AIME", 3), (None, "AIME", 5), (START, "other", 5), (START, "ACHAT", 2)]
    counted = spark.createDataFrame(rows, "timestamp timestamp, action_type string, n int")
    return counted.select("timestamp", "action_type", F.explode(F.sequence(F.lit(1), "n")).alias("price"))


def test_outages_and_bursts_are_found_and_a_new_level_is_learned(spark):
    rows = action_anomalies(_activity(spark)).collect()
    assert len(rows) == 24 * 42 * 3
    found = {int((r.window_start - START).total_seconds() // 3600) for r in rows if r.anomalous}
    assert {OUTAGE, BURST} <= found
    assert all(abs(hour - DOUBLED) < 24 * 4 for hour in found - {OUTAGE, BURST})


def test_no_events(spark):
    nothing = spark.createDataFrame([], "timestamp timestamp, action_type string")
    assert hourly_grid(nothing).count() == 0 and action_anomalies(nothing).count() == 0
