"""Properties of the graph and window operators on random small event sets (made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import activity, graph, windows

BASE = dt.datetime(2024, 1, 1, 10, 0)



def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


event = st.tuples(
    st.one_of(st.none(), st.integers(0, 900).map(lambda s: BASE + dt.timedelta(seconds=s))),
    maybe(["usr_1", "usr_2", "usr_3"]),
    maybe(["Paris", "Lyon"]),
    maybe(["prod_1", "prod_2"]),
    maybe(["Mode", "Maison"]),
    maybe(["sel_1", "sel_2"]),
    maybe(["AIME", "VOUT", "ACHAT", "aime"]),
    maybe([10.0, 20.0]),
    st.just("f"),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_window_counts_sum_to_five_per_timed_event(spark, rows):
    events = spark.createDataFrame(rows, S.INTERACTION_SCHEMA)
    total = windows.sliding_action_counts(events).agg(F.sum("event_count")).first()[0] or 0
    assert total == 5 * sum(1 for r in rows if r[0] is not None)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_degree_laws(spark, rows):
    events = spark.createDataFrame(rows, S.INTERACTION_SCHEMA)
    active = activity.active_events(events, "5 minutes")
    degrees = graph.vertex_degrees(active)
    by_join = graph.vertex_degrees_by_join(graph.graph_vertices(active), graph.graph_edges(active))
    assert sorted(map(tuple, degrees.collect()), key=repr) == sorted(map(tuple, by_join.collect()), key=repr)

    edges = graph.graph_edges(active)
    offers = active.select("seller_id", "product_id", "price").distinct().count()
    assert edges.count() == active.count() + offers
    per_id = graph.collapse_vertices(degrees).where(F.col("id").isNotNull())
    sums = per_id.agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert (sums[0] or 0) == edges.where(F.col("dst").isNotNull()).count()
    assert (sums[1] or 0) == edges.where(F.col("src").isNotNull()).count()
