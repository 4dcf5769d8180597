"""Iterative graph algorithms on the active graph: PageRank and connected components.

Both iterate DataFrame joins and aggregates. The loop on the driver only holds
the iteration count and one convergence figure. Each iteration's result goes
into the session's checkpoint folder, which cuts the plan and the lineage, so
a lost executor recomputes at most one iteration. An iteration that does not
converge within its limit is an error, never a silent partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.components import component_labels
from agora.session import work_root


def _materialise(df: DataFrame) -> DataFrame:
    """Write one iteration's result to the checkpoint folder.

    An iteration reads the previous result more than once, so without a cut
    the logical plan would double with every iteration.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 200,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (parallel edges
    each count). Scores sum to 1.

    The teleport term and the dangling mass are both spread uniformly, so
    the PageRank vector is proportional to the solution of
    ``y = 1 + damping * M y`` (``M`` the column-stochastic transition matrix
    of the vertices that have out-edges), normalised to sum 1. That series
    needs no global scalar per iteration, and on an acyclic graph (such as a
    marketplace graph, where every edge ends at a product) it is exact after
    longest-path-plus-one iterations. Iteration stops when the relative L1
    change of ``y`` is at most ``tol``.

    Each iteration joins ``y`` to the weighted edges once and merges the
    flowing mass with the previous values by a union and one aggregate per
    vertex (an outer join of ``y`` with a table derived from it would square
    Spark's size estimate at every iteration).
    """
    spark = vertices.sparkSession
    work_root(spark)
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    weights = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        weights.join(out_w, on="src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .checkpoint(eager=True)
    )
    y = ids.select("id", F.lit(1.0).alias("y")).checkpoint(eager=True)
    for _ in range(max_iter):
        flowing = links.join(y.select(F.col("id").alias("src"), "y"), on="src").select(
            F.col("dst").alias("id"),
            F.lit(None).cast("double").alias("old"),
            (F.col("y") * F.col("share")).alias("mass"),
        )
        staying = y.select("id", F.col("y").alias("old"), F.lit(0.0).alias("mass"))
        updated = _materialise(
            staying.unionByName(flowing)
            .groupBy("id")
            .agg(F.max("old").alias("old"), F.sum("mass").alias("inflow"))
            .where(F.col("old").isNotNull())
            .select("id", "old", (F.lit(1.0) + F.lit(damping) * F.col("inflow")).alias("y"))
        )
        y = updated.select("id", "y")
        change = updated.agg(F.sum(F.abs(F.col("y") - F.col("old"))), F.sum("y")).first()
        if change[1] is None or change[0] <= tol * change[1]:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} within {max_iter} iterations")
    total = y.select(F.sum("y")).scalar()
    return y.select("id", (F.col("y") / total).alias("pagerank"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components: each id labelled with the smallest id of its component.

    Ids compare in binary (code point) order. Ids without an edge to another
    id are components of their own. Returns ``id``, ``component`` and
    ``component_size``.
    """
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    labels = ids.join(component_labels(edges), on="id", how="left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="component").select("id", "component", "component_size")
