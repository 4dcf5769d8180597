"""Analysis of published graph snapshots.

A publication is one nested row: ``snapshot_id``, ``source`` (the publishing
job), ``batch_id``, ``stats``, and the ``vertices`` and ``edges`` arrays. A
source publishes in ``(batch_id, snapshot_id)`` order; a batch republished
after a restart keeps its batch id and gets a newer snapshot id.

Array contents are only exploded where elements must be compared; KPIs and
counts are read from ``stats`` and array sizes. "Newest per source" and "per
batch" are map-side ``max`` aggregates over structs ordered by the
publication key, and "previous publication" is a range-partitioned running
maximum, so no step gathers a source's history into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import vertex_kind
from agora.operators.graph import ranked
from agora.operators.ordered import exclusive_prefix_max

_STAT_FIELDS = (
    "total_active_interactions",
    "active_users_count",
    "active_sellers_count",
    "active_products_count",
)


def _summary(publications: DataFrame) -> DataFrame:
    """One flat row per publication: key, stats fields and array sizes."""
    return publications.select(
        "source",
        "batch_id",
        "snapshot_id",
        F.col("stats.timestamp").alias("published_at"),
        *[F.col(f"stats.{name}").alias(name) for name in _STAT_FIELDS],
        F.coalesce(F.size("vertices.id"), F.lit(0)).cast("long").alias("vertex_count"),
        F.coalesce(F.size("edges.src"), F.lit(0)).cast("long").alias("edge_count"),
    )


_SUMMARY_FIELDS = ("published_at", *_STAT_FIELDS, "vertex_count", "edge_count")


def kpi_history(publications: DataFrame) -> DataFrame:
    """KPIs per (source, batch id); a republished batch resolves to its newest publication."""
    latest = F.max(F.struct("snapshot_id", *_SUMMARY_FIELDS)).alias("p")
    return (
        _summary(publications)
        .groupBy("source", "batch_id")
        .agg(latest)
        .select("source", "batch_id", *[F.col(f"p.{c}").alias(c) for c in _SUMMARY_FIELDS])
    )


def resolved_publications(publications: DataFrame) -> DataFrame:
    """One publication per (source, batch id): a republished batch resolves to its newest snapshot."""
    newest = publications.groupBy("source", "batch_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    return publications.join(newest.select("snapshot_id"), on="snapshot_id", how="left_semi")


def degree_history(publications: DataFrame) -> DataFrame:
    """Degree of every vertex id in every batch of every source, replays resolved.

    Repeated elements of one id collapse as the dashboard draws them:
    smallest type, then label (null first), then degree.
    """
    return collapsed_elements(resolved_publications(publications)).select(
        "source", "batch_id", "id", "type", "degree"
    )


def latest_publication_keys(publications: DataFrame) -> DataFrame:
    """Per source, the key of its newest publication: greatest batch id, then snapshot id."""
    newest = F.max(F.struct("batch_id", "snapshot_id")).alias("k")
    return publications.groupBy("source").agg(newest).select("source", "k.batch_id", "k.snapshot_id")


def latest_publications(publications: DataFrame) -> DataFrame:
    """The newest publication row of each source."""
    keys = latest_publication_keys(publications).select("snapshot_id")
    return publications.join(keys, on="snapshot_id", how="left_semi")


def empty_latest(spark: SparkSession) -> DataFrame:
    """The default answer when nothing was published: null keys and zero counts."""
    return spark.range(1).select(
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("long").alias("snapshot_id"),
        F.lit(None).cast("string").alias("published_at"),
        *[F.lit(0).cast("long").alias(c) for c in (*_STAT_FIELDS, "vertex_count", "edge_count")],
    )


def read_latest(publications: DataFrame) -> DataFrame:
    """Newest publication of each source, or one empty default row when there is none."""
    newest = F.max(F.struct("batch_id", "snapshot_id", *_SUMMARY_FIELDS)).alias("p")
    found = (
        _summary(publications)
        .groupBy("source")
        .agg(newest)
        .select(
            "source",
            "p.batch_id",
            "p.snapshot_id",
            *[F.col(f"p.{c}").alias(c) for c in _SUMMARY_FIELDS],
        )
    )
    any_row = publications.select(F.lit(1).alias("_k")).limit(1)
    default = (
        empty_latest(publications.sparkSession)
        .withColumn("_k", F.lit(1))
        .join(any_row, on="_k", how="left_anti")
        .drop("_k")
    )
    return found.unionByName(default)


def top_central_of_latest(publications: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most central vertex elements of each source's newest publication."""
    elements = latest_publications(publications).select("source", F.explode("vertices").alias("v")).select(
        "source", "v.id", "v.type", "v.label", F.coalesce("v.degree", F.lit(0)).cast("long").alias("degree")
    )
    order = [
        F.desc_nulls_last("degree"),
        F.asc_nulls_last("id"),
        F.asc_nulls_last("type"),
        F.asc_nulls_last("label"),
    ]
    return ranked(elements, order, k, partition=["source"]).select(
        "source", F.col("rank").cast("int"), "id", "type", vertex_kind(F.col("type")).alias("kind"), "degree"
    )


def previous_publication(publications: DataFrame) -> DataFrame:
    """Per publication, the snapshot id of the one before it in its source (null for the first)."""
    keys = publications.select("source", "batch_id", "snapshot_id")
    with_prev = exclusive_prefix_max(
        keys,
        ["batch_id", "snapshot_id"],
        F.struct("batch_id", "snapshot_id"),
        "_prev",
        group=["source"],
    )
    return with_prev.select("source", "snapshot_id", F.col("_prev.snapshot_id").alias("prev_snapshot_id"))


def _diff(current: DataFrame, order: DataFrame, key_cols: list[str]) -> DataFrame:
    """Added, kept and removed keys of each publication against the previous one.

    ``current`` holds the distinct keys of each publication (``source``,
    ``snapshot_id``, keys). The previous set of publication ``p`` is the
    current set of its predecessor, relabelled to ``p``.
    """
    successor = order.where(F.col("prev_snapshot_id").isNotNull()).select(
        F.col("prev_snapshot_id").alias("_of"), F.col("snapshot_id").alias("_next")
    )
    renamed = {c: f"_p_{c}" for c in ("source", *key_cols)}
    previous = current.join(successor, current["snapshot_id"] == successor["_of"], "inner").select(
        F.col("source").alias(renamed["source"]),
        F.col("_next").alias("_p_snapshot_id"),
        *[F.col(c).alias(renamed[c]) for c in key_cols],
        F.lit(True).alias("_prev"),
    )
    cur = current.select("source", "snapshot_id", *key_cols, F.lit(True).alias("_cur"))
    cond = [
        F.col("source").eqNullSafe(F.col(renamed["source"])),
        F.col("snapshot_id") == F.col("_p_snapshot_id"),
    ] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in key_cols]
    joined = cur.join(previous, cond, "full_outer")
    in_cur = F.col("_cur").isNotNull()
    change = (
        F.when(in_cur & F.col("_prev").isNotNull(), F.lit("kept"))
        .when(in_cur, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return joined.select(
        F.when(in_cur, F.col("source")).otherwise(F.col(renamed["source"])).alias("source"),
        F.when(in_cur, F.col("snapshot_id")).otherwise(F.col("_p_snapshot_id")).alias("snapshot_id"),
        *[F.when(in_cur, F.col(c)).otherwise(F.col(renamed[c])).alias(c) for c in key_cols],
        change.alias("change"),
    )


def vertex_diff(publications: DataFrame) -> DataFrame:
    """Per publication and vertex id: added, kept or removed against the previous publication."""
    ids = (
        publications.select("source", "snapshot_id", F.explode("vertices").alias("v"))
        .select("source", "snapshot_id", F.col("v.id").alias("id"))
        .distinct()
    )
    return _diff(ids, previous_publication(publications), ["id"])


def edge_diff(publications: DataFrame) -> DataFrame:
    """Per publication and edge key (src, dst, relationship): added, kept or removed."""
    keys = (
        publications.select("source", "snapshot_id", F.explode("edges").alias("e"))
        .select("source", "snapshot_id", "e.src", "e.dst", "e.relationship")
        .distinct()
    )
    return _diff(keys, previous_publication(publications), ["src", "dst", "relationship"])


def validate_publications(publications: DataFrame) -> DataFrame:
    """Internal consistency of each publication.

    ``degree_mismatches`` counts vertex elements whose stored in, out or
    degree differ from what its edges imply (matched on id; a null id expects
    zero; a null stored value is a mismatch). ``stats_mismatch`` compares the
    KPIs with the non-offer edges and the vertex elements of each type.
    """
    endpoints = (
        publications.select("snapshot_id", F.explode("edges").alias("e"))
        .select(
            "snapshot_id",
            F.inline(
                F.array(
                    F.struct(F.col("e.dst").alias("id"), F.lit(1).alias("d_in"), F.lit(0).alias("d_out")),
                    F.struct(F.col("e.src").alias("id"), F.lit(0).alias("d_in"), F.lit(1).alias("d_out")),
                )
            ),
        )
        .where(F.col("id").isNotNull())
        .groupBy("snapshot_id", "id")
        .agg(F.sum("d_in").alias("exp_in"), F.sum("d_out").alias("exp_out"))
    )
    elements = publications.select("snapshot_id", F.explode("vertices").alias("v")).select(
        "snapshot_id", "v.id", F.col("v.in").alias("s_in"), F.col("v.out").alias("s_out"), F.col("v.degree").alias("s_deg")
    )
    checked = elements.join(endpoints, on=["snapshot_id", "id"], how="left")
    exp_in = F.coalesce("exp_in", F.lit(0))
    exp_out = F.coalesce("exp_out", F.lit(0))
    ok = (F.col("s_in") == exp_in) & (F.col("s_out") == exp_out) & (F.col("s_deg") == exp_in + exp_out)
    mismatches = checked.groupBy("snapshot_id").agg(
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("degree_mismatches")
    )
    def count_type(t: str):
        return F.size(F.filter(F.coalesce("vertices", F.array()), lambda v: v["type"] == F.lit(t))).cast("long")

    interactions = F.size(
        F.filter(F.coalesce("edges", F.array()), lambda e: ~F.coalesce(e["relationship"] == F.lit(S.RELATION_OFFER), F.lit(False)))
    ).cast("long")
    stats_mismatch = ~F.coalesce(
        (F.col("stats.total_active_interactions") == interactions)
        & (F.col("stats.active_users_count") == count_type(S.TYPE_USER))
        & (F.col("stats.active_sellers_count") == count_type(S.TYPE_SELLER))
        & (F.col("stats.active_products_count") == count_type(S.TYPE_PRODUCT)),
        F.lit(False),
    )
    pubs = publications.select("snapshot_id", "source", "batch_id", stats_mismatch.alias("stats_mismatch"))
    return pubs.join(mismatches, on="snapshot_id", how="left").select(
        "snapshot_id",
        "source",
        "batch_id",
        F.coalesce("degree_mismatches", F.lit(0)).cast("long").alias("degree_mismatches"),
        "stats_mismatch",
    )


def collapsed_elements(publications: DataFrame) -> DataFrame:
    """One vertex per (publication, id): smallest type, then label (null first), then degree."""
    best = F.min(F.struct("v.type", "v.label", "v.degree")).alias("b")
    return (
        publications.select("source", "batch_id", "snapshot_id", F.explode("vertices").alias("v"))
        .groupBy("source", "batch_id", "snapshot_id", F.col("v.id").alias("id"))
        .agg(best)
        .select("source", "batch_id", "snapshot_id", "id", "b.type", "b.label", "b.degree")
    )


CURRENT_GRAPH_COLUMNS = ("source", "id", "type", "label", "degree", "batch_id", "snapshot_id")


def empty_current_graph(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "source string, id string, type string, label string, degree bigint, batch_id bigint, snapshot_id bigint",
    )


def merge_publications(current: DataFrame, publications: DataFrame) -> DataFrame:
    """Apply new publications to a maintained current-graph vertex table.

    Applying a publication upserts its vertices by id and deletes the ids it
    lacks, so a source's rows become the collapsed vertices of its newest
    publication. A publication no newer than what the table already holds
    for its source changes nothing, which makes re-applying idempotent. Rows
    carry the (batch id, snapshot id) they came from.
    """
    incoming = latest_publication_keys(publications)
    held = current.groupBy("source").agg(F.max(F.struct("batch_id", "snapshot_id")).alias("held"))
    newer = (
        incoming.join(held, on="source", how="left")
        .where(F.col("held").isNull() | (F.struct("batch_id", "snapshot_id") > F.col("held")))
        .select("source", "snapshot_id")
    )
    winners = publications.join(newer.select("snapshot_id"), on="snapshot_id", how="left_semi")
    replaced = collapsed_elements(winners).select(*CURRENT_GRAPH_COLUMNS)
    kept = current.join(newer.select("source"), on="source", how="left_anti").select(*CURRENT_GRAPH_COLUMNS)
    return kept.unionByName(replaced)


def diff_keys(previous: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys of two snapshots compared: ``change`` is added, kept or removed.

    Keys compare null-safely, so a null id is a value like any other.
    """
    prev = previous.select(*[F.col(k).alias(f"_p_{k}") for k in keys]).distinct().withColumn("_prev", F.lit(True))
    cur = current.select(*keys).distinct().withColumn("_cur", F.lit(True))
    joined = cur.join(prev, [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys], "full_outer")
    in_cur = F.col("_cur").isNotNull()
    change = (
        F.when(in_cur & F.col("_prev").isNotNull(), F.lit("kept"))
        .when(in_cur, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return joined.select(
        *[F.when(in_cur, F.col(k)).otherwise(F.col(f"_p_{k}")).alias(k) for k in keys], change.alias("change")
    )


def diff_vertices(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Vertex ids added, kept or removed between two vertex tables."""
    return diff_keys(previous, current, ["id"])


def diff_edges(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Edge keys (src, dst, relationship) added, kept or removed between two edge tables."""
    return diff_keys(previous, current, ["src", "dst", "relationship"])
