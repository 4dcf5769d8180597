"""Continuous ingestion of landed raw lines into the typed events table.

A landed file can be delivered twice. What is remembered of the past is the
names of the finished files, not their lines: a micro-batch drops the rows of
files that an earlier one finished, removes repeated physical lines among its
own, parses the rest with the rules of the batch ingestion and writes it under
its batch id. A replayed micro-batch overwrites its own folders and looks only
at earlier ones, so the output is exactly-once, whatever the grouping of files
into micro-batches. A file must land whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora import schema as S
from agora.sources.batch_folders import latest_complete_batch
from agora.sources.json_events import ingest_event_lines


class LineIngester:
    """``foreachBatch`` function that appends typed events below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finished = f"{self.root}/finished-files"
        fresh = batch
        if latest_complete_batch(spark, finished, batch_id) is not None:
            earlier = spark.read.schema("file_name string, batch_id long").parquet(finished)
            seen = earlier.where(F.col("batch_id") < batch_id).select("file_name").distinct()
            fresh = batch.join(seen, on="file_name", how="left_anti")
        ingest_event_lines(fresh).write.mode("overwrite").parquet(f"{self.root}/events/batch_id={batch_id}")
        names = batch.select("file_name").distinct()
        names.write.mode("overwrite").parquet(f"{finished}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The typed events of all micro-batches."""
        return spark.read.schema(S.INGESTED_SCHEMA).parquet(f"{self.root}/events").select(*S.INGESTED_SCHEMA.names)


def start_ingest(
    lines: DataFrame, ingester: LineIngester, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Run an ingester on every micro-batch of a stream of landed lines."""
    writer = lines.writeStream.foreachBatch(ingester).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
