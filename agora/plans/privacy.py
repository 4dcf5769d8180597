"""Jobs that carry out users' rights over their data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import erasure
from agora.session import ensure_utc, new_work_dir
from agora.sources.tables import read_interactions, read_publications, table_path


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ("usr_100",), output_dir: str | None = None
) -> DataFrame:
    """Write the events and graph snapshots again without the users who asked to be erased.

    ``output_dir`` gets both tables under their usual names and must not hold
    them yet; the tables read are left alone, to be replaced once the new ones are
    complete. Returns every vertex that stays with its corrected degrees.
    """
    ensure_utc(spark)
    out = output_dir or new_work_dir(spark, "erased")
    erasure.erase_from_events(read_interactions(spark, data_dir), user_ids).write.parquet(table_path(out, "interactions"))
    erasure.erase_from_snapshots(read_publications(spark, data_dir), user_ids).write.parquet(table_path(out, "graph_snapshots"))
    left = read_publications(spark, out).select("snapshot_id", F.inline("vertices"))
    return left.withColumnsRenamed({"in": "in_degree", "out": "out_degree"}).select(
        "snapshot_id", "id", "type", "label", "in_degree", "out_degree", "degree"
    )
