"""Erasing users from events and snapshots, and forecasting purchases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.erasure import erase_from_events, erase_from_snapshots
from agora.operators.forecasts import demand_forecast, hourly_purchases
from agora.plans.privacy import erase_users
from agora.sources.tables import read_interactions

SNAPSHOT = (
    "snapshot_id long, stats struct<timestamp:string,total_active_interactions:long,active_users_count:long,"
    "active_sellers_count:long,active_products_count:long>, "
    "vertices array<struct<id:string,type:string,label:string,in:long,out:long,degree:long>>, "
    "edges array<struct<src:string,dst:string,relationship:string,price:double>>, note string"
)


@pytest.fixture(scope="module")
def snapshots(spark):
    """Made-up snapshots: one with the user under two spellings, one without, one of nobody else."""
    first = (
        1, ("t", 5, 3, 1, 1),
        [("u1", "User", "Nice", 0, 1, 1), ("p1", "Product", "Deco", 5, 0, 5), ("u1 ", "User", "Lyon", 0, 2, 2),
         ("s1", "Seller", "Vendeur", 0, 1, 1), (None, "User", None, 1, None, None), ("p1", "Product", "Mode", None, 0, 5),
         ("U1", "User", "Nice", 0, 1, 1)],
        [("u1", "p1", "AIME", 1.0), ("u1 ", "p1", None, 1.0), ("s1", "p1", "PROPOSE", 1.0), ("s1", "u1", "PROPOSE", 1.0),
         ("U1", "p1", "AIME", 1.0), ("u1", None, "AIME", None), (None, "p1", "AIME", 2.0)],
        "n",
    )
    second = (2, ("t", 1, 1, 0, 1), [("u2", "User", "Nice", 0, 1, 1), ("p1", "Product", "Deco", 1, 0, 1)], [("u2", "p1", "AIME", 1.0)], None)
    third = (3, ("t", 1, 1, 0, 0), [("u1", "User", "Nice", 0, 1, 1)], [("u1", "p9", "AIME", 1.0)], None)
    return spark.createDataFrame([first, second, third, (4, None, [], [], None)], SNAPSHOT)


def test_snapshots_without_a_user(snapshots):
    found = {r.snapshot_id: r for r in erase_from_snapshots(snapshots, ["u1", "nobody"]).collect()}
    assert tuple(found[1].stats) == ("t", 2, 1, 1, 1)
    assert [tuple(v) for v in found[1].vertices] == [
        ("p1", "Product", "Deco", 3, 0, 3), ("s1", "Seller", "Vendeur", 0, 0, 0), (None, "User", None, 1, None, None),
        ("p1", "Product", "Mode", None, 0, 3), ("U1", "User", "Nice", 0, 1, 1),
    ]
    assert [tuple(e)[:2] for e in found[1].edges] == [("s1", "p1"), ("U1", "p1"), (None, "p1")] and found[1].note == "n"
    assert found[2] == snapshots.where("snapshot_id = 2").first()
    assert (tuple(found[3].stats), found[3].vertices, found[3].edges) == (("t", 0, 0, 0, 0), [], [])
    assert found[4] == snapshots.where("snapshot_id = 4").first()


def test_a_second_erasure_changes_nothing(snapshots):
    once = erase_from_snapshots(snapshots, ["u1"])
    assert sorted(once.collect()) == sorted(erase_from_snapshots(once, ["u1"]).collect())


def test_events_of_others_stay(spark):
    events = spark.createDataFrame([("u1",), (" u1  ",), ("U1",), ("u10",), (None,), ("u1\t",)], "user_id string")
    assert [r.user_id for r in erase_from_events(events, ["u1"]).collect()] == ["U1", "u10", None, "u1\t"]


def test_erased_tables_are_written_and_old_ones_never_replaced(spark, data_root):
    folder, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="agora-erased-")
    left = erase_users(spark, folder, output_dir=out)
    assert left.where("trim(id) = 'usr_100'").isEmpty()
    before, after = read_interactions(spark, folder), read_interactions(spark, out)
    assert before.count() - after.count() == before.where("trim(user_id) = 'usr_100'").count() > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        erase_users(spark, folder, output_dir=out)


def _bought(at, cat="Deco", n=1, action="ACHAT"):
    return [(at, f"u{i}", "Nice", "p1", cat, "s1", action, 1.0, "f") for i in range(n)]


def test_forecast_covers_every_category_and_coming_hour(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [row for d in range(14) for row in _bought(day + dt.timedelta(days=d, hours=12), n=20)]
    rows += rows[:50] + _bought(day, "Mode") + _bought(day, None) + _bought(None) + _bought(day + dt.timedelta(days=14, minutes=5), "Sport", action="AIME")
    found = demand_forecast(spark.createDataFrame(rows, S.INTERACTION_SCHEMA)).collect()
    first = day + dt.timedelta(days=14, hours=1)
    hours = [first + dt.timedelta(hours=h) for h in range(168)]
    assert Counter((r.product_cat, r.hour_start) for r in found) == Counter((cat, h) for cat in ("Deco", "Mode") for h in hours)
    deco = {r.hour_start: r.expected_purchases for r in found if r.product_cat == "Deco"}
    assert all(18 < n < 23 if at.hour == 12 else 0 <= n < 0.2 for at, n in deco.items())
    assert demand_forecast(spark.createDataFrame(rows[:0], S.INTERACTION_SCHEMA)).count() == 0


def test_forecast_beats_the_mean_on_a_held_out_week(spark, data_root):
    events = read_interactions(spark, os.path.join(data_root, "sf0.1"))
    cut = events.agg(F.max("timestamp")).first()[0] - dt.timedelta(days=7)
    known = events.where(F.col("timestamp") < F.lit(cut))
    forecast = {(r.product_cat, r.hour_start): r.expected_purchases for r in demand_forecast(known).collect()}
    actual = {(r.product_cat, r["at"]): r.purchases for r in hourly_purchases(events.where(F.col("timestamp") >= F.lit(cut))).collect()}
    learned = hourly_purchases(known).groupBy("product_cat").agg(F.sum("purchases") / (24 * 24)).collect()
    mean = dict(tuple(r) for r in learned)
    error = sum((actual.get(key, 0) - n) ** 2 for key, n in forecast.items())
    plain = sum((actual.get(key, 0) - mean[key[0]]) ** 2 for key in forecast)
    print(error, plain)
    assert error < 0.5 * plain
