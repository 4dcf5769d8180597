"""Connected components of an edge table by alternating stars.

Each round rewires the edges in two steps. The *large star* step links every
larger neighbour of an id to the smallest id in its neighbourhood; the *small
star* step does the same for the smaller neighbours. Neither step ever breaks
a component apart, and together they flatten every component into one star
around its smallest id in a number of rounds that grows with the logarithm of
its size, also for long chains. The loop ends only when every component is a
star; it never returns unfinished labels.

Each round is written below the session's checkpoint folder and read back, so
plans stay small and a lost executor costs at most one round. Joins are on an
id and its smallest neighbour; adaptive execution splits the hot centre of a
giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import new_work_dir
from agora.sources.batch_folders import remove_folder


class RoundStore:
    """Results of an iteration, written as Parquet below a fresh work folder.

    Reading a written result back gives Spark real size statistics. Results
    older than the previous one are removed; only this run created them.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.written = 0
        self.rotating: list[str] = []

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; it joins the rotation of results."""
        path = f"{self.root}/round={self.written}"
        self.written += 1
        df.write.parquet(path)
        self.rotating.append(path)
        if len(self.rotating) > 2:
            remove_folder(self.spark, self.rotating.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("near"))
    return (
        both.where(F.col("low") > F.col("high"))
        .join(least, on="high")
        .select(F.col("low").alias("high"), F.least("near", "high").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("near"))
    moved = (
        edges.join(least, on="high")
        .where(F.col("low") != F.col("near"))
        .select(F.col("low").alias("high"), F.col("near").alias("low"))
    )
    return moved.unionByName(least.select("high", F.col("near").alias("low"))).distinct()


def _is_finished(edges: DataFrame) -> bool:
    """Every id hangs on one centre, and no centre hangs on another."""
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_id = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_id.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def component_labels(pairs: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id linked to another one.

    Ids that occur in no pair with a different id get no row; they are their
    own component. Pairs with a null end are ignored. Raises if ``max_rounds``
    rounds do not finish, which no graph of realistic size reaches.
    """
    store = RoundStore(pairs.sparkSession, "components")
    edges = store.put(
        pairs.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    for _ in range(max_rounds):
        if _is_finished(edges):
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        edges = store.put(_small_star(_large_star(edges)))
    raise RuntimeError(f"components not finished after {max_rounds} rounds")
