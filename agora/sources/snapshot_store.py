"""Publishing graph snapshots as three tables, and reading them back.

Layout below a root folder::

    <root>/vertices/batch_id=<n>/attempt=<a>/   vertex rows with degrees
    <root>/edges/batch_id=<n>/attempt=<a>/      edge rows
    <root>/stats/batch_id=<n>/attempt=<a>/      KPI rows, written last

Every part is written by the executors; nothing passes through the driver.
Each publication of a batch id is a new attempt in folders of its own, and an
attempt exists for readers once its stats are complete. So a replay never
touches what is being read: until it is finished, readers keep getting the
whole earlier attempt, and afterwards the whole new one. A failed write
raises, so a streaming batch fails and is retried on restart.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from agora import schema as S

# The parts of a snapshot in the order in which they are written.
SCHEMAS = {"vertices": S.VERTEX_DEGREE_SCHEMA, "edges": S.EDGE_SCHEMA, "stats": S.STATS_SCHEMA}


def _part_path(root: str, part: str, batch_id: int, attempt: str) -> str:
    return f"{root.rstrip('/')}/{part}/batch_id={int(batch_id)}/attempt={attempt}"


def write_snapshot(root: str, batch_id: int, vertices: DataFrame, edges: DataFrame, stats: DataFrame) -> None:
    """Publish one snapshot under ``batch_id``: vertices, then edges, then stats."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # names sort by time
    for part, table in zip(SCHEMAS, (vertices, edges, stats), strict=True):
        table.write.parquet(_part_path(root, part, batch_id, attempt))


def complete_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest complete attempt of every published batch id, from folder names alone."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_part_path(root, "stats", 0, "*/_SUCCESS").replace("=0/", "=*/"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    names = sorted((f.getParent().getName().split("=")[1], f.getName().split("=")[1]) for f in folders)
    return {int(batch_id): attempt for batch_id, attempt in names}


def read_published(spark: SparkSession, root: str, part: str, *group: str) -> DataFrame:
    """One part of all published batches, with their batch id and the text columns ``group``."""
    fields = [StructField(name, StringType()) for name in group] + SCHEMAS[part].fields + [StructField("batch_id", LongType())]
    paths = [_part_path(root, part, batch_id, attempt) for batch_id, attempt in complete_attempts(spark, root).items()]
    if not paths:
        return spark.createDataFrame([], StructType(fields))
    found = spark.read.schema(StructType(fields)).option("basePath", f"{root.rstrip('/')}/{part}").parquet(*paths)
    return found.select(*[field.name for field in fields])


def published_stats(spark: SparkSession, root: str, *group: str) -> DataFrame:
    """Stats rows of all published batches with their batch id."""
    return read_published(spark, root, "stats", *group)


def read_snapshot(spark: SparkSession, root: str, batch_id: int) -> dict[str, DataFrame]:
    """The three tables of one published batch."""
    attempt = complete_attempts(spark, root)[batch_id]
    return {
        part: spark.read.schema(schema).parquet(_part_path(root, part, batch_id, attempt))
        for part, schema in SCHEMAS.items()
    }


def latest_batch_id(spark: SparkSession, root: str) -> int | None:
    """The greatest batch id with a complete publication, or None."""
    return max(complete_attempts(spark, root), default=None)


def empty_snapshot(spark: SparkSession) -> dict[str, DataFrame]:
    """The default before anything is published: zero counts, null time, no vertices or edges."""
    stats = spark.createDataFrame([(None, 0, 0, 0, 0)], S.STATS_SCHEMA)
    return {
        "vertices": spark.createDataFrame([], S.VERTEX_DEGREE_SCHEMA),
        "edges": spark.createDataFrame([], S.EDGE_SCHEMA),
        "stats": stats,
    }


def read_latest_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest complete snapshot below ``root``, or the empty default."""
    batch_id = latest_batch_id(spark, root)
    if batch_id is None:
        return empty_snapshot(spark)
    return read_snapshot(spark, root, batch_id)
