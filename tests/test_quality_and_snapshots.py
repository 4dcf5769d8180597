"""Quality checks on hand-made rows; incremental snapshot merging; ordered running maxima."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import quality, snapshots
from agora.operators.ordered import exclusive_prefix_max
from agora.plans.history import quarantine_invalid_events
from agora.sources.tables import read_interactions, read_publications
from tests.fixtures import ts

# Made-up events, one per failing reason, in check order, plus one valid row.
ROWS = [
    (None, "usr_1", "c", "prod_1", "x", "sel_1", "AIME", 1.0, "f"),
    (ts(1, 0), None, "c", "prod_1", "x", "sel_1", "AIME", 1.0, "f"),
    (ts(1, 0), "usr_1 ", "c", "prod_1", "x", "sel_1", "AIME", 1.0, "f"),
    (ts(1, 0), "usr_1", "c", "prod_1", "x", "sel_1", "aime", 1.0, "f"),
    (ts(1, 0), "usr_1", "c", "prod_1", "x", "sel_1", "ACHAT", 0.0, "f"),
    (ts(1, 0), "usr_1", "c", "prod_1", "x", "sel_1", "ACHAT", 2.0, "f"),
]


def test_first_failing_reason(spark):
    df = spark.createDataFrame(ROWS, S.INTERACTION_SCHEMA)
    reasons = [r.reason for r in quality.with_reason(df).collect()]
    assert reasons == ["missing_time", "missing_id", "bad_id", "bad_action", "bad_price", None]


def test_prefix_max_matches_brute_force(spark, data_root):
    events = read_interactions(spark, os.path.join(data_root, "odd"))
    files = events.groupBy("file_name").agg(F.max("timestamp").alias("m"))
    got = {r.file_name: r.prev for r in exclusive_prefix_max(files, ["file_name"], F.col("m"), "prev", partitions=7).collect()}
    ordered = sorted((r.file_name, r.m) for r in files.collect())
    running, expected = None, {}
    for name, m in ordered:
        expected[name] = running
        if m is not None:
            running = m if running is None else max(running, m)
    assert got == expected


def test_merge_is_incremental_and_idempotent(spark, data_root):
    pubs = read_publications(spark, os.path.join(data_root, "sf0.01"))
    empty = snapshots.empty_current_graph(spark)
    once = snapshots.merge_publications(empty, pubs)
    early = pubs.where(F.col("batch_id") <= 10)
    late = pubs.where(F.col("batch_id") > 10)
    stepwise = snapshots.merge_publications(snapshots.merge_publications(empty, early).checkpoint(), late)
    again = snapshots.merge_publications(stepwise.checkpoint(), pubs)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(once) == rows(stepwise) == rows(again)


def test_diff_applied_to_previous_gives_current(spark, data_root):
    pubs = read_publications(spark, os.path.join(data_root, "sf0.01"))
    diff = snapshots.vertex_diff(pubs)
    ids = pubs.select("snapshot_id", F.explode("vertices.id").alias("id")).distinct()
    current = {(r.snapshot_id, r.id) for r in ids.collect()}
    rebuilt = {(r.snapshot_id, r.id) for r in diff.where(F.col("change") != "removed").collect()}
    assert rebuilt == current


def test_two_snapshot_diff(spark):
    from agora.sources.tables import from_rows

    previous = from_rows(spark, [("a",), ("b",), (None,)], "id string")
    current = from_rows(spark, [("b",), ("c",), (None,), ("c",)], "id string")
    got = {(r.id, r.change) for r in snapshots.diff_vertices(previous, current).collect()}
    assert got == {("a", "removed"), ("b", "kept"), ("c", "added"), (None, "kept")}


def test_quarantine_job_splits_in_one_pass(spark, data_root):
    import tempfile

    from agora.plans.history import quarantine_invalid_events

    out = tempfile.mkdtemp(prefix="agora-quarantine-")
    folder = os.path.join(data_root, "odd")
    bad = quarantine_invalid_events(spark, folder, output_dir=f"{out}/q")
    clean = spark.read.parquet(f"{out}/q/table=clean")
    total = read_interactions(spark, folder).count()
    assert bad.count() + clean.count() == total
    assert clean.where(F.col("reason").isNotNull()).count() == 0


def test_both_event_tables_are_written_when_no_event_fails(spark, tmp_path):
    spark.createDataFrame(ROWS[-1:], S.INTERACTION_SCHEMA).write.parquet(f"{tmp_path}/interactions.parquet")
    assert quarantine_invalid_events(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert [spark.read.parquet(f"{tmp_path}/out/table={table}").count() for table in ("clean", "quarantine")] == [1, 0]
