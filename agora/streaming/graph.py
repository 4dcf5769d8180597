"""Live graph publication inside ``foreachBatch``.

Two scopes:

* **per file** (:class:`BatchGraphPublisher`): each arriving file is its own
  graph, made of that file's rows within the horizon of its newest event.
  One micro-batch may carry many files; the graphs of all of them are
  computed grouped by file and published together. Nothing carries over
  between files.
* **rolling** (:class:`RollingGraphPublisher`): the graph of the last horizon
  across micro-batches. Each micro-batch reads the active rows kept by the
  latest earlier batch, adds its own rows, keeps those within the horizon
  of the newest time seen, stores them under its batch id and publishes the
  snapshot. Reading only earlier batches' state makes a replayed batch
  produce the same result, and the kept rows never exceed one horizon.

Every write is keyed by the micro-batch id, so a batch that is replayed after
a failure replaces its own output; a failed write raises and fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import interval, snapshot_time
from agora.operators import activity
from agora.operators.graph import graph_edges, graph_stats, vertex_degrees
from agora.operators.publish import STAT_COLUMNS, publish_active_graph
from agora.session import ensure_utc
from agora.sources.batch_folders import latest_complete_batch, remove_folder
from agora.sources.snapshot_store import published_stats, read_published, write_snapshot


def per_file_active(events: DataFrame, horizon: str = S.DEFAULT_HORIZON, file_col: str = "file_name") -> DataFrame:
    """Rows within the horizon of their own file's newest event time."""
    newest = events.groupBy(file_col).agg(F.max("timestamp").alias("_file_max"))
    return (
        events.join(newest, on=file_col, how="inner")
        .where(F.col("timestamp") >= F.col("_file_max") - interval(horizon))
        .drop("_file_max")
    )


def per_file_kpis(events: DataFrame, horizon: str = S.DEFAULT_HORIZON, file_col: str = "file_name") -> DataFrame:
    """Graph KPIs of each file's own graph; files without a timed row give no row."""
    return graph_stats(per_file_active(events, horizon, file_col), file_col).select(file_col, *STAT_COLUMNS)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


class BatchGraphPublisher:
    """``foreachBatch`` function publishing the graph and KPIs of every arriving file.

    The vertices, edges and stats of all files of a micro-batch are written
    together, each row with its file, so the number of jobs does not depend
    on the number of files.
    """

    def __init__(self, root: str, horizon: str = S.DEFAULT_HORIZON, file_col: str = "file_name"):
        self.root = root.rstrip("/")
        self.horizon = horizon
        self.file_col = file_col

    @property
    def snapshot_root(self) -> str:
        return f"{self.root}/snapshots"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        # Every grouping below is within a file, so this is the only shuffle of the events.
        partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        by_file = batch.repartition(partitions, self.file_col)
        active = per_file_active(by_file, self.horizon, self.file_col).persist()
        try:
            if active.isEmpty():
                return  # no timed row: keep the previous snapshot
            stats = graph_stats(active, self.file_col).select(
                self.file_col, snapshot_time().alias("timestamp"), *STAT_COLUMNS
            )
            write_snapshot(
                self.snapshot_root, batch_id,
                vertex_degrees(active, self.file_col), graph_edges(active, self.file_col), stats,
            )
        finally:
            active.unpersist()

    def _newest_batches(self, spark: SparkSession) -> DataFrame:
        """Per published file, its row of KPIs; a file delivered again keeps its latest batch's."""
        newest = F.max(F.struct("batch_id", *STAT_COLUMNS)).alias("k")
        return published_stats(spark, self.snapshot_root, self.file_col).groupBy(self.file_col).agg(newest)

    def kpis(self, spark: SparkSession) -> DataFrame:
        """KPI rows of all files published so far."""
        return self._newest_batches(spark).select(self.file_col, *[F.col(f"k.{c}").alias(c) for c in STAT_COLUMNS])

    def vertices(self, spark: SparkSession) -> DataFrame:
        """Vertices with degrees of all files published so far."""
        newest = self._newest_batches(spark).select(self.file_col, "k.batch_id")
        return read_published(spark, self.snapshot_root, "vertices", self.file_col).join(
            newest, on=[self.file_col, "batch_id"], how="left_semi"
        ).drop("batch_id")


class RollingGraphPublisher:
    """``foreachBatch`` function maintaining and publishing the rolling-horizon graph."""

    def __init__(self, root: str, horizon: str = S.DEFAULT_HORIZON):
        self.root = root.rstrip("/")
        self.horizon = horizon
        self.kept: list[str] = []

    @property
    def snapshot_root(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def state_root(self) -> str:
        return f"{self.root}/active"

    def _carried(self, spark: SparkSession, batch_id: int, columns: list[str]) -> DataFrame | None:
        """Active rows stored by the latest complete batch before ``batch_id``, if any."""
        latest = latest_complete_batch(spark, self.state_root, batch_id)
        if latest is None:
            return None
        return spark.read.parquet(f"{self.state_root}/batch_id={latest}").select(*columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        columns = batch.columns
        carried = self._carried(spark, batch_id, columns)
        rows = batch if carried is None else carried.unionByName(batch)
        newest = activity.latest_time_micros(rows)
        state_path = f"{self.state_root}/batch_id={batch_id}"
        bound = activity.time_literal(newest) - interval(self.horizon)
        _overwrite(rows.where(F.col("timestamp") >= bound), state_path)
        # A replay reads the state before it; older folders of this run have no reader left.
        self.kept.append(state_path)
        if len(self.kept) > 2:
            remove_folder(spark, self.kept.pop(0))
        if newest is None:
            return  # nothing timed yet: keep the previous snapshot
        publish_active_graph(spark.read.parquet(state_path), self.snapshot_root, batch_id)


def start_graph_query(
    stream: DataFrame, publisher, checkpoint: str, available_now: bool = False, processing_time: str | None = None
):
    """Run a publisher on every micro-batch of ``stream``, with its own checkpoint."""
    writer = stream.writeStream.foreachBatch(publisher).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
