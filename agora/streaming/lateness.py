"""Lateness of arriving files, reported live.

For each arriving file, the watermark is the greatest event time of all
earlier files minus the lateness allowance, and the report counts the rows
behind it. Inside ``foreachBatch``, the files of a micro-batch get their
running maximum from a range-partitioned prefix maximum, combined with the
maximum carried from earlier micro-batches. The carried value is one row
stored per batch id, and a batch reads the one stored by the batch before
it, so a replayed batch writes the same report. Files must arrive in name
order, as landed files do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import interval
from agora.operators.activity import time_literal
from agora.operators.ordered import exclusive_prefix_max
from agora.session import ensure_utc
from agora.sources.batch_folders import latest_complete_batch


class LateFileReporter:
    """``foreachBatch`` function writing one lateness row per arriving file."""

    def __init__(self, root: str, delay: str = S.DEFAULT_DELAY, file_col: str = "file_name"):
        self.root = root.rstrip("/")
        self.delay = delay
        self.file_col = file_col

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def _carried_max(self, spark: SparkSession, batch_id: int) -> int | None:
        """Greatest event time (microseconds) seen by batches before ``batch_id``, or None."""
        latest = latest_complete_batch(spark, f"{self.root}/seen", batch_id)
        if latest is None:
            return None
        return spark.read.parquet(f"{self.root}/seen/batch_id={latest}").first()["seen"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        prior_lit = time_literal(self._carried_max(spark, batch_id))
        files = batch.groupBy(self.file_col).agg(F.max("timestamp").alias("_file_max"))
        marks = exclusive_prefix_max(files, [self.file_col], F.col("_file_max"), "_earlier").select(
            self.file_col, (F.greatest("_earlier", prior_lit) - interval(self.delay)).alias("watermark")
        )
        late = F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))
        report = (
            batch.select(self.file_col, "timestamp")
            .join(marks, on=self.file_col)
            .groupBy(self.file_col, "watermark")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        )
        report.write.mode("overwrite").parquet(f"{self.report_path}/batch_id={batch_id}")
        seen = batch.agg(F.unix_micros(F.greatest(F.max("timestamp"), prior_lit)).alias("seen"))
        seen.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/seen/batch_id={batch_id}")

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.report_path).select(self.file_col, "watermark", "rows", "late_rows")
