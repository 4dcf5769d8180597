"""The live job: window counts and per-file graph publication on one event source."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora import schema as S
from agora.streaming.counts import start_live_table, windowed_counts
from agora.streaming.graph import BatchGraphPublisher, start_graph_query


@dataclass
class LivePipeline:
    spark: SparkSession
    counts: StreamingQuery
    graph: StreamingQuery
    publisher: BatchGraphPublisher
    table: str

    def _both_active(self) -> bool:
        return self.counts.isActive and self.graph.isActive

    def await_either(self, timeout: float | None = None) -> None:
        """Wait until either query ends (or fails), then stop both.

        Terminations of other queries of the session are forgotten first, so
        only these two queries end the wait.
        """
        try:
            if self._both_active():
                self.spark.streams.resetTerminated()
                if self._both_active():
                    self.spark.streams.awaitAnyTermination(timeout)
        finally:
            self.stop()

    def await_both(self) -> None:
        """Wait for both queries on bounded input; as soon as one fails, stop the other."""
        queries = (self.counts, self.graph)
        try:
            while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
                time.sleep(0.2)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in (self.counts, self.graph):
            if query.isActive:
                query.stop()
        for query in (self.counts, self.graph):
            if query.exception() is not None:
                raise query.exception()


def start_pipeline(
    stream: DataFrame,
    root: str,
    table: str = "action_aggregates",
    horizon: str = S.DEFAULT_HORIZON,
    delay: str = S.DEFAULT_DELAY,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> LivePipeline:
    """Start the window-count query and the graph query side by side, each with its own checkpoint."""
    root = root.rstrip("/")
    counts = start_live_table(
        windowed_counts(stream, delay),
        table,
        f"{root}/checkpoints/counts",
        available_now=available_now,
        state_partitions=state_partitions,
    )
    publisher = BatchGraphPublisher(f"{root}/graph", horizon)
    graph = start_graph_query(stream, publisher, f"{root}/checkpoints/graph", available_now=available_now)
    return LivePipeline(stream.sparkSession, counts, graph, publisher, table)


def pipeline_totals(spark: SparkSession, pipeline: LivePipeline) -> DataFrame:
    """Final totals of both queries: window rows and events, and the last published KPIs."""
    windows = spark.table(pipeline.table).agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("window_event_total"),
    )
    kpis = pipeline.publisher.kpis(spark)
    last = kpis.orderBy(F.desc("file_name")).limit(1)
    key = F.lit(1).alias("_k")
    last_cols = [
        F.coalesce(F.max(c), F.lit(0)).cast("long").alias(f"last_{c}")
        for c in ("total_active_interactions", "active_users_count", "active_sellers_count", "active_products_count")
    ]
    return windows.select(key, "*").join(last.agg(*last_cols).select(key, "*"), on="_k").drop("_k")
