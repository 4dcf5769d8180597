"""Order-dependent aggregates computed without a single-task window.

A running aggregate over a global order (every earlier file, every earlier
publication of a source) would normally be a window without partitioning,
which Spark runs in one task. Here the rows are range-partitioned on the
order key instead: each range computes its local running value, the few
per-range totals are combined in range order, and each row takes the
greater of its local value and the carry from earlier ranges. Work and
memory per task stay bounded by the range size. The range-partitioned rows
are checkpointed once, so that every use sees the same assignment of rows
to ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import work_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exclusive_prefix_max(
    df: DataFrame,
    order: list[str],
    value: Column,
    out: str,
    group: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same group that come strictly earlier.

    ``order`` must be unique within a group. Null values are ignored; the
    first row of a group gets null.
    """
    group = list(group or [])
    n = _partitions(df, partitions)
    work_root(df.sparkSession)
    # Range bounds come from a sample whose rows depend on shuffle fetch
    # order, so the range assignment is written once and read by both uses.
    ranged = (
        df.withColumn("_value", value)
        .repartitionByRange(n, *group, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_value").over(earlier))
    per_range = ranged.groupBy("_range", *group).agg(F.max("_value").alias("_range_max"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", *group, F.max("_range_max").over(before).alias("_carry"))
    joined = local.join(carry, on=["_range", *group], how="left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_value", "_range", "_local", "_carry")


def global_place(
    df: DataFrame, order: list[Column], out: str, group: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = place of the row within its group, from 1, in ``order``.

    ``order`` must be unique within a group. A group may be larger than a task.
    """
    work_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *group, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order)))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_size"))
    earlier = sizes.select("_range", *group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"))
    placed = local.join(earlier, on=["_range", *group]).withColumn(out, F.col("_local") + F.col("_earlier"))
    return placed.drop("_range", "_local", "_earlier")
