"""Graph operators on the hand-made edge-case batch, against hand-derived values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.operators import activity, display, graph, windows
from tests.fixtures import EXPECTED_DEGREES, edge_case_events, ts


def test_active_set_is_inclusive_to_the_microsecond(spark):
    active = activity.active_events(edge_case_events(spark), "5 minutes")
    times = sorted(r.timestamp for r in active.collect())
    assert times[0] == ts(9, 55) and len(times) == 6


def test_vertex_degrees(spark):
    active = activity.active_events(edge_case_events(spark))
    got = {tuple(r) for r in graph.vertex_degrees(active).collect()}
    assert got == EXPECTED_DEGREES


def test_degrees_by_join_agree_with_single_aggregate(spark):
    active = activity.active_events(edge_case_events(spark))
    joined = graph.vertex_degrees_by_join(graph.graph_vertices(active), graph.graph_edges(active))
    assert {tuple(r) for r in joined.collect()} == EXPECTED_DEGREES


def test_stats_and_edges(spark):
    active = activity.active_events(edge_case_events(spark))
    stats = graph.graph_stats(active).first()
    assert tuple(stats) == (6, 5, 2, 2, 3)
    assert graph.graph_edges(active).count() == 10
    assert graph.collapse_edges(graph.graph_edges(active)).count() == 8


def test_top_central_is_the_first_five_rows(spark):
    active = activity.active_events(edge_case_events(spark))
    top = graph.top_central(graph.vertex_degrees(active)).collect()
    assert [(r.rank, r.id, r.degree) for r in top] == [
        (1, "prod_1", 5),
        (2, "prod_2", 5),
        (3, "sel_1", 3),
        (4, "usr_1", 2),
        (5, "usr_1", 2),
    ]


def test_collapse_keeps_one_row_per_id(spark):
    active = activity.active_events(edge_case_events(spark))
    collapsed = {r.id: r for r in graph.collapse_vertices(graph.vertex_degrees(active)).collect()}
    assert collapsed["usr_1"].label == "Acheteur (Lyon)" and collapsed["usr_1"].degree == 2
    assert len(collapsed) == 8
    top = graph.most_connected(graph.collapse_vertices(graph.vertex_degrees(active))).collect()
    assert [r.id for r in top] == ["prod_1", "prod_2", "sel_1", "usr_1", "usr_2"]


def test_display_attributes(spark):
    active = activity.active_events(edge_case_events(spark))
    edges = {(r.src, r.dst, r.relationship): r for r in display.edge_display(
        graph.collapse_edges(graph.graph_edges(active))).collect()}
    assert edges[("usr_2", "prod_2", "ACHAT")].caption == "achat (300 €)"
    assert edges[("usr_2", "prod_1", "VOUT")].weight == 2.2
    assert edges[(None, "prod_2", "AIME")].edge_key == "null_prod_2_AIME"
    vertices = {r.id: r for r in display.vertex_display(
        graph.collapse_vertices(graph.vertex_degrees(active))).collect()}
    assert vertices["prod_1"].size is None and vertices["prod_1"].kind == "Produit"
    assert vertices["sel_1"].size == 18 and vertices["sel_1"].kind == "Vendeur"


def test_price_text_drops_a_final_zero_and_expands_exponents(spark):
    from agora.functions import double_text

    values = [300.0, 118.25, 0.5, 12345678.0, 1.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(double_text(F.col("p"))).collect()]
    assert got == ["300", "118.25", "0.5", "12345678", "0.00015"]


def test_sliding_windows(spark):
    events = edge_case_events(spark)
    counts = windows.sliding_action_counts(events)
    rows = counts.collect()
    assert len(rows) == 22 and sum(r.event_count for r in rows) == 35
    latest = windows.latest_windows(events).collect()
    assert [(r.window_start.time(), r.action_type, r.event_count) for r in latest] == [
        (dt.time(10, 0), "VOUT", 1),
        (dt.time(9, 59), "ACHAT", 1),
        (dt.time(9, 59), "AIME", 1),
        (dt.time(9, 59), "VOUT", 1),
        (dt.time(9, 58), "ACHAT", 1),
    ]


def test_empty_active_set(spark):
    events = edge_case_events(spark).where(F.col("timestamp").isNull())
    active = activity.active_events(events)
    assert active.count() == 0
    assert tuple(graph.graph_stats(active).first()) == (0, 0, 0, 0, 0)
    assert not activity.has_active_events(events)
