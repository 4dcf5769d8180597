"""Building a graph snapshot from active events, publishing it, and nesting it.

:func:`build_snapshot` gives the three parts of a snapshot as DataFrames;
:func:`publish_active_graph` writes them under a batch id (see
:mod:`agora.sources.snapshot_store`); :func:`snapshot_document` nests them
into the single JSON document a dashboard consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import snapshot_time
from agora.operators.graph import graph_edges, graph_stats, vertex_degrees
from agora.sources.snapshot_store import write_snapshot

STAT_COLUMNS = (
    "total_active_interactions",
    "active_users_count",
    "active_sellers_count",
    "active_products_count",
)


def build_snapshot(active: DataFrame, as_of: str | None = None) -> dict[str, DataFrame]:
    """Vertices with degrees, edges and the stats row of the active graph."""
    stats = graph_stats(active).select(snapshot_time(as_of).alias("timestamp"), *STAT_COLUMNS)
    return {"vertices": vertex_degrees(active), "edges": graph_edges(active), "stats": stats}


def publish_active_graph(active: DataFrame, root: str, batch_id: int, as_of: str | None = None) -> dict[str, DataFrame]:
    """Write the snapshot of ``active`` under ``batch_id`` (stats last) and return its parts.

    The active rows are cached for the duration of the writes, since all
    three parts read them; the cache is released before returning.
    """
    cached = active.persist()
    try:
        parts = build_snapshot(cached, as_of)
        write_snapshot(root, batch_id, parts["vertices"], parts["edges"], parts["stats"])
    finally:
        cached.unpersist()
    return parts


def snapshot_document(active: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row holding the JSON document ``{stats, vertices, edges}``.

    Vertex degrees are written under ``in`` and ``out``; null values are
    written as JSON null. This gathers the whole graph into one value and is
    meant for the bounded graphs a dashboard draws; large graphs are
    published as tables with :func:`publish_active_graph`.
    """
    parts = build_snapshot(active, as_of)
    vertex = F.struct(
        "id", "type", "label", F.col("in_degree").alias("in"), F.col("out_degree").alias("out"), "degree"
    )
    edge = F.struct("src", "dst", "relationship", "price")
    key = F.lit(1).alias("_k")
    vertices = parts["vertices"].agg(F.collect_list(vertex).alias("vertices")).select(key, "vertices")
    edges = parts["edges"].agg(F.collect_list(edge).alias("edges")).select(key, "edges")
    stats = parts["stats"].select(key, F.struct(F.col("timestamp"), *STAT_COLUMNS).alias("stats"))
    # Each side is exactly one row (a global aggregate) under the same constant key.
    doc = stats.join(vertices, on="_k").join(edges, on="_k")
    return doc.select(
        F.to_json(F.struct("stats", "vertices", "edges"), {"ignoreNullFields": "false"}).alias("document")
    )
