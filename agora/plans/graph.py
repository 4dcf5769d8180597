"""Jobs over the activity graph of the recent horizon.

All of them start from the active set of ``interactions``: the rows within
``horizon`` of the latest event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora import schema as S
from agora.operators import activity, display, graph
from agora.operators import centrality as cent
from agora.operators import sketches
from agora.session import ensure_utc, new_work_dir
from agora.sources.standins import click_stream_events, order_line_events
from agora.sources.tables import read_interactions, read_table

H = S.DEFAULT_HORIZON


def _active(spark: SparkSession, data_dir: str, horizon: str) -> DataFrame:
    ensure_utc(spark)
    return activity.active_events(read_interactions(spark, data_dir), horizon)


def active_events(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Events within ``horizon`` of the latest event time, all columns unchanged."""
    return _active(spark, data_dir, horizon)


def latest_event_time(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """The latest event time and the start of the horizon it implies."""
    ensure_utc(spark)
    return activity.latest_event_time(read_interactions(spark, data_dir), horizon)


def event_count(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """All rows and active rows, in one scan."""
    ensure_utc(spark)
    return activity.event_count(read_interactions(spark, data_dir), horizon)


def user_vertices(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Buyer vertices: one per distinct (user, city) in the active set."""
    return graph.user_vertices(_active(spark, data_dir, horizon))


def seller_vertices(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Seller vertices: one per distinct seller in the active set."""
    return graph.seller_vertices(_active(spark, data_dir, horizon))


def product_vertices(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Product vertices: one per distinct (product, category) in the active set."""
    return graph.product_vertices(_active(spark, data_dir, horizon))


def graph_vertices(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """All vertices of the active graph without repeats."""
    return graph.graph_vertices(_active(spark, data_dir, horizon))


def interaction_edges(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """One user-to-product edge per active event."""
    return graph.interaction_edges(_active(spark, data_dir, horizon))


def offer_edges(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """One offer edge per distinct active (seller, product, price)."""
    return graph.offer_edges(_active(spark, data_dir, horizon))


def graph_edges(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Interaction and offer edges together."""
    return graph.graph_edges(_active(spark, data_dir, horizon))


def out_degree(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Edges leaving each source id."""
    return graph.out_degree(graph.graph_edges(_active(spark, data_dir, horizon)))


def in_degree(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Edges reaching each target id."""
    return graph.in_degree(graph.graph_edges(_active(spark, data_dir, horizon)))


def vertex_degrees(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Degree centrality of every vertex row of the active graph."""
    return graph.vertex_degrees(_active(spark, data_dir, horizon))


def graph_stats(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """The four dashboard KPIs plus the distinct non-null users."""
    return graph.graph_stats(_active(spark, data_dir, horizon))


def approx_graph_stats(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """The dashboard KPIs with sketch-based distinct counts."""
    return sketches.approx_graph_stats(_active(spark, data_dir, horizon))


def top_central(spark: SparkSession, data_dir: str, horizon: str = H, k: int = 5) -> DataFrame:
    """The ``k`` vertex rows of highest degree, as the centrality table ranks them."""
    return graph.top_central(graph.vertex_degrees(_active(spark, data_dir, horizon)), k)


def collapse_vertices(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """One vertex per id, as the dashboard draws them."""
    return graph.collapse_vertices(graph.vertex_degrees(_active(spark, data_dir, horizon)))


def collapse_edges(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """One edge per (src, dst, relationship) with its parallel count."""
    return graph.collapse_edges(graph.graph_edges(_active(spark, data_dir, horizon)))


def vertex_display(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Kind and drawn size of each collapsed vertex."""
    return display.vertex_display(collapse_vertices(spark, data_dir, horizon))


def edge_display(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Key, caption and weight of each collapsed edge."""
    return display.edge_display(collapse_edges(spark, data_dir, horizon))


def most_connected_now(spark: SparkSession, data_dir: str, horizon: str = H, k: int = 5) -> DataFrame:
    """The ``k`` most connected distinct ids of the active graph."""
    return graph.most_connected(collapse_vertices(spark, data_dir, horizon), k)


def top_central_per_type(spark: SparkSession, data_dir: str, horizon: str = H, k: int = 5) -> DataFrame:
    """The ``k`` most connected users, sellers and products, each type apart."""
    return graph.top_central_per_type(collapse_vertices(spark, data_dir, horizon), k)


def pagerank_centrality(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """PageRank of every non-null vertex id of the active graph."""
    active = _active(spark, data_dir, horizon)
    return cent.pagerank(graph.graph_vertices(active), graph.graph_edges(active))


def connected_components(spark: SparkSession, data_dir: str, horizon: str = H) -> DataFrame:
    """Connected clusters of the active graph, edges taken as undirected."""
    active = _active(spark, data_dir, horizon)
    return cent.connected_components(graph.graph_vertices(active), graph.graph_edges(active))


def _degrees_of_written(events: DataFrame, horizon: str) -> DataFrame:
    """Degrees of the active part of joined events, which are written once and read for time and graph."""
    path = new_work_dir(events.sparkSession, "joined-events")
    events.write.parquet(path)
    written = events.sparkSession.read.schema(events.schema).parquet(path)
    return graph.vertex_degrees(activity.active_events(written, horizon))


def click_stream_graph(spark: SparkSession, data_dir: str, horizon: str = "7 days") -> DataFrame:
    """Degree centrality of the stand-in graph built from the click stream and parts."""
    ensure_utc(spark)
    events = click_stream_events(read_table(spark, data_dir, "events"), read_table(spark, data_dir, "part"))
    return _degrees_of_written(events, horizon)


def order_line_graph(spark: SparkSession, data_dir: str, horizon: str = "365 days") -> DataFrame:
    """Degree centrality of the stand-in graph built from order lines."""
    ensure_utc(spark)
    events = order_line_events(
        *(read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation", "part"))
    )
    return _degrees_of_written(events, horizon)
