"""Jobs that publish graph snapshots and analyse published ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import activity, publish
from agora.operators import snapshots as snap
from agora.session import ensure_utc, new_work_dir
from agora.sources.batch_folders import latest_complete_batch
from agora.sources.snapshot_store import read_snapshot
from agora.sources.tables import read_interactions, read_publications


def snapshot_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per source and batch, replays resolved to the newest publication."""
    return snap.kpi_history(read_publications(spark, data_dir))


def vertex_degree_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of each vertex id per source and batch, as a time series."""
    return snap.degree_history(read_publications(spark, data_dir))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete publication per source, or the empty default."""
    return snap.read_latest(read_publications(spark, data_dir))


def snapshot_top_central(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most central vertices of each source's newest publication."""
    return snap.top_central_of_latest(read_publications(spark, data_dir), k)


def snapshot_vertex_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex ids added, kept or removed by each publication."""
    return snap.vertex_diff(read_publications(spark, data_dir))


def snapshot_edge_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge keys added, kept or removed by each publication."""
    return snap.edge_diff(read_publications(spark, data_dir))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored degrees and KPIs of each publication checked against its own arrays."""
    return snap.validate_publications(read_publications(spark, data_dir))


def merge_current_graph(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the stored publications to a maintained current-graph table and return the table.

    ``table_dir`` holds the table as numbered versions: the newest complete
    one is read, merged with the publications and written as the next. A new
    folder starts with an empty table.
    """
    root = table_dir or new_work_dir(spark, "current-graph")
    version = latest_complete_batch(spark, root, 2**62)
    current = snap.empty_current_graph(spark)
    if version is not None:
        current = spark.read.schema(current.schema).parquet(f"{root}/batch_id={version}")
    path = f"{root}/batch_id={0 if version is None else version + 1}"
    snap.merge_publications(current, read_publications(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(current.schema).parquet(path).select("source", "id", "type", "label", "degree")


def publish_graph_snapshot(
    spark: SparkSession,
    data_dir: str,
    horizon: str = S.DEFAULT_HORIZON,
    batch_id: int = 0,
    root: str | None = None,
) -> DataFrame:
    """Build the graph of the horizon and publish it under ``batch_id``.

    Returns one summary row read back from the published tables, or no row
    when there is no active event (nothing is published then).
    """
    ensure_utc(spark)
    out = root or new_work_dir(spark, "snapshots")
    active = activity.active_events(read_interactions(spark, data_dir), horizon)
    if not activity.has_active_events(active):
        return spark.createDataFrame(
            [],
            "batch_id bigint, total_active_interactions bigint, active_users_count bigint, "
            "active_sellers_count bigint, active_products_count bigint, vertex_rows bigint, edge_rows bigint",
        )
    publish.publish_active_graph(active, out, batch_id)
    parts = read_snapshot(spark, out, batch_id)
    key = F.lit(1).alias("_k")
    v = parts["vertices"].agg(F.count(F.lit(1)).alias("vertex_rows")).select(key, "vertex_rows")
    e = parts["edges"].agg(F.count(F.lit(1)).alias("edge_rows")).select(key, "edge_rows")
    s = parts["stats"].select(key, *publish.STAT_COLUMNS)
    return s.join(v, on="_k").join(e, on="_k").select(
        F.lit(batch_id).cast("long").alias("batch_id"), *publish.STAT_COLUMNS, "vertex_rows", "edge_rows"
    )


def snapshot_document(
    spark: SparkSession, data_dir: str, horizon: str = S.DEFAULT_HORIZON, as_of: str = "2026-04-01T00:00:00"
) -> DataFrame:
    """The active graph nested into one JSON document, stamped with ``as_of``."""
    ensure_utc(spark)
    active = activity.active_events(read_interactions(spark, data_dir), horizon)
    return publish.snapshot_document(active, as_of)
