"""Replayed publications, maintained tables, exact JSON text, strict lines, extreme prices."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from agora.functions import double_text
from agora.operators import activity, publish, quality, relational, snapshots
from agora.plans.snapshots import merge_current_graph
from agora.sources import snapshot_store as store
from agora.sources.json_events import parse_event_lines
from tests.fixtures import edge_case_events


def test_a_stopped_replay_leaves_the_old_snapshot_whole(spark):
    root = tempfile.mkdtemp(prefix="agora-replay-")
    events = edge_case_events(spark)
    publish.publish_active_graph(activity.active_events(events), root, 3, as_of="old")
    before = {part: sorted(map(repr, df.collect())) for part, df in store.read_latest_snapshot(spark, root).items()}
    # A replay of the same batch that stops after its vertices.
    spark.createDataFrame([("x", "User", "y", 0, 0, 0)], store.SCHEMAS["vertices"]).write.parquet(
        f"{root}/vertices/batch_id=3/attempt=9"
    )
    after = {part: sorted(map(repr, df.collect())) for part, df in store.read_latest_snapshot(spark, root).items()}
    assert after == before


def test_the_current_graph_keeps_sources_between_calls(spark, data_root):
    publications = spark.read.parquet(os.path.join(data_root, "sf0.01", "graph_snapshots.parquet"))
    first_source = publications.agg(F.min("source")).first()[0]
    work = tempfile.mkdtemp(prefix="agora-current-")
    publications.where(F.col("source") == first_source).write.parquet(f"{work}/a/graph_snapshots.parquet")
    publications.where(F.col("source") != first_source).write.parquet(f"{work}/b/graph_snapshots.parquet")
    rows = lambda df: sorted(map(repr, df.collect()))
    whole = rows(merge_current_graph(spark, os.path.join(data_root, "sf0.01")))
    merge_current_graph(spark, f"{work}/a", f"{work}/table")
    assert rows(merge_current_graph(spark, f"{work}/b", f"{work}/table")) == whole
    assert rows(merge_current_graph(spark, f"{work}/a", f"{work}/table")) == whole


def test_lines_must_be_one_object_and_numbers_keep_their_text(spark):
    fifty_digits = "1234567890" * 5
    lines = [
        ('{"user_id":"a"} garbage', None), ('{"user_id":"a"}{"user_id":"b"}', None), ('{"user_id":"a"},{"user_id":"b"}', None),
        ('{"user_id":"a"}] [', None), ('{"user_id":12.50}', "12.50"), ('{"user_id": 1e3}', "1e3"),
        (f'{{"user_id":{fifty_digits}}}', fifty_digits), ('{"user_city":"\\"user_id\\": 7","user_id":-0.10}', "-0.10"),
    ]
    df = spark.createDataFrame([("f", n, line) for n, (line, _) in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r.line_no: r.user_id for r in parse_event_lines(df).collect()}
    assert got == {n: expected for n, (_, expected) in enumerate(lines)}


def test_extreme_prices_are_written_in_full(spark):
    values = {1e30: "1" + "0" * 30, 1.5e-13: "0.00000000000015", 12345678.5: "12345678.5", 1e7: "10000000", 300.0: "300",
              -2.5e-5: "-0.000025", 1.2345e20: "123450000000000000000", 118.25: "118.25"}
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text(F.col("x")).alias("t"))
    assert {r.x: r.t for r in df.collect()} == values


def test_an_id_with_a_final_line_break_is_malformed(spark):
    row = edge_case_events(spark).limit(1).select(
        quality.invalid_reason(ts=F.current_timestamp(), user=F.lit("usr_1\n"), product=F.lit("prod_1"),
                               seller=F.lit("sel_1"), action=F.lit("AIME"), price=F.lit(1.0)))
    assert row.first()[0] == "bad_id"


def test_distinct_rows_and_edge_diff(spark):
    old = spark.createDataFrame([("a", "b", "AIME"), ("a", "b", "AIME"), (None, "c", "VOUT")], "src string, dst string, relationship string")
    new = spark.createDataFrame([("a", "b", "AIME"), ("d", "b", "ACHAT")], old.schema)
    assert relational.distinct_rows(old).count() == 2
    changes = {(r.src, r.change) for r in snapshots.diff_edges(old, new).collect()}
    assert changes == {("a", "kept"), (None, "removed"), ("d", "added")}
