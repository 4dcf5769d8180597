"""Publishing snapshots: round trip, empty default, replay and incomplete batches."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from agora.operators import activity, graph, publish
from agora.sources import snapshot_store as store
from tests.fixtures import EXPECTED_DEGREES, edge_case_events


def test_publish_and_read_latest(spark):
    root = tempfile.mkdtemp(prefix="agora-snap-")
    assert store.latest_batch_id(spark, root) is None
    empty = store.read_latest_snapshot(spark, root)
    assert tuple(empty["stats"].first()) == (None, 0, 0, 0, 0)
    assert empty["vertices"].count() == 0 and empty["edges"].count() == 0

    events = edge_case_events(spark)
    first = events.where(F.col("file_name") == "f1")
    publish.publish_active_graph(activity.active_events(first), root, 0, as_of="t0")
    publish.publish_active_graph(activity.active_events(events), root, 1, as_of="t1")
    latest = store.read_latest_snapshot(spark, root)
    assert {tuple(r) for r in latest["vertices"].collect()} == EXPECTED_DEGREES
    assert latest["edges"].count() == 10
    assert latest["stats"].first()["timestamp"] == "t1"

    # Replaying batch 1 rewrites the same snapshot.
    publish.publish_active_graph(activity.active_events(events), root, 1, as_of="t1")
    assert store.read_latest_snapshot(spark, root)["edges"].count() == 10

    # A batch whose stats were never written is not visible to readers.
    parts = publish.build_snapshot(activity.active_events(first), "t2")
    parts["vertices"].write.parquet(f"{root}/vertices/batch_id=2")
    assert store.latest_batch_id(spark, root) == 1


def test_snapshot_document_round_trip(spark):
    active = activity.active_events(edge_case_events(spark))
    doc = json.loads(publish.snapshot_document(active, as_of="2024-01-01T10:00:05").first()["document"])
    assert doc["stats"] == {
        "timestamp": "2024-01-01T10:00:05",
        "total_active_interactions": 6,
        "active_users_count": 5,
        "active_sellers_count": 2,
        "active_products_count": 2,
    }
    vertices = {(v["id"], v["type"], v["label"], v["in"], v["out"], v["degree"]) for v in doc["vertices"]}
    assert vertices == EXPECTED_DEGREES
    assert len(doc["edges"]) == 10
    assert any(e["src"] is None for e in doc["edges"]) and all("src" in e for e in doc["edges"])
    expected_edges = sorted(graph.graph_edges(active).collect(), key=repr)
    got_edges = sorted((tuple(e[k] for k in ("src", "dst", "relationship", "price")) for e in doc["edges"]), key=repr)
    assert [tuple(r) for r in expected_edges] == got_edges


def test_snapshot_document_matches_graph_tables(spark, data_root):
    from agora.sources.tables import read_interactions

    active = activity.active_events(read_interactions(spark, os.path.join(data_root, "sf0.01")), "1 day")
    doc = json.loads(publish.snapshot_document(active, as_of="x").first()["document"])
    vertices = sorted(((v["id"], v["type"], v["label"], v["in"], v["out"], v["degree"]) for v in doc["vertices"]), key=repr)
    assert vertices == sorted((tuple(r) for r in graph.vertex_degrees(active).collect()), key=repr)
    assert len(doc["edges"]) == graph.graph_edges(active).count()
    stats = graph.graph_stats(active).first()
    assert doc["stats"]["total_active_interactions"] == stats.total_active_interactions
    assert doc["stats"]["active_users_count"] == stats.active_users_count
