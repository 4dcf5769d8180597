"""Ingestion of landed JSON lines into the typed events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.quality import with_reason
from agora.session import ensure_utc, new_work_dir
from agora.sources.batch_folders import folder_exists
from agora.sources.json_events import ingest_event_lines, is_blank, landed_lines, parse_event_lines
from agora.sources.tables import read_event_lines


def ingest_event_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse every distinct landed line with the eight-field schema, write the typed table, return it."""
    ensure_utc(spark)
    out = output_dir or new_work_dir(spark, "events")
    ingest_event_lines(read_event_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _add_to_archive(spark: SparkSession, valid: DataFrame, archive: str) -> None:
    """Merge valid events into the archive by day; each distinct event keeps the first file that carried it.

    Only the days that the new events fall on are written again, after their
    new content is complete elsewhere, so a run that fails can be repeated.
    """
    new = valid.select(*S.EVENT_FIELDS, "file_name", F.to_date("timestamp").alias("day"))
    if folder_exists(spark, archive):
        stored = spark.read.schema(new.schema).parquet(archive)
        new = new.unionByName(stored.join(new.select("day").distinct(), on="day", how="left_semi").select(*new.columns))
    first = new.groupBy(*S.EVENT_FIELDS, "day").agg(F.min("file_name").alias("file_name")).hint("rebalance", "day")
    merged = new_work_dir(spark, "archived-days")
    first.write.parquet(merged)
    days = spark.read.schema(first.schema).parquet(merged).hint("rebalance", "day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(archive)


def _add_to_quarantine(spark: SparkSession, invalid: DataFrame, quarantine: str) -> None:
    """Append the invalid lines that the quarantine does not hold yet."""
    new = invalid.select("file_name", "line_no", F.col("text").alias("line"), "reason")
    if folder_exists(spark, quarantine):
        new = new.join(spark.read.schema(new.schema).parquet(quarantine), on=["file_name", "line_no", "line"], how="left_anti")
    new.write.mode("append").parquet(quarantine)


def archive_landed_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Add landed files to an event archive by day, and account for every line per file.

    Below ``output_dir``, ``archive`` holds each distinct valid event once,
    partitioned by its UTC day, with the first file that carried it, and
    ``quarantine`` the invalid lines with their text and first failing check.
    Both keep what earlier runs stored, since the source deletes old files; a
    run over files that are stored already changes nothing. Events of a day are
    gathered before they are written, so the archive does not keep one file per
    landed file; adaptive execution splits large days.
    """
    ensure_utc(spark)
    out = output_dir or new_work_dir(spark, "event-archive")
    lines = landed_lines(read_event_lines(spark, data_dir))
    checked_dir = new_work_dir(spark, "checked-lines")
    named = lines.withColumn("text", F.col("line"))
    with_reason(parse_event_lines(named, keep=("file_name", "line_no", "text"))).write.parquet(checked_dir)
    checked = spark.read.parquet(checked_dir)
    _add_to_quarantine(spark, checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    _add_to_archive(spark, checked.where(F.col("reason").isNull()), f"{out}/archive")
    archived = spark.read.parquet(f"{out}/archive").groupBy("file_name").agg(F.count(F.lit(1)).alias("archived_lines"))
    fates = checked.groupBy("file_name").agg(
        F.count("reason").alias("invalid_lines"), F.count_if(F.col("reason").isNull()).alias("valid_lines")
    )
    totals = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col("line"))).alias("blank_lines")
    )
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    return totals.join(fates, on="file_name", how="left").join(archived, on="file_name", how="left").select(
        "file_name",
        "lines",
        "blank_lines",
        known("invalid_lines").alias("invalid_lines"),
        (known("valid_lines") - known("archived_lines")).alias("repeated_lines"),
        known("archived_lines").alias("archived_lines"),
    )
