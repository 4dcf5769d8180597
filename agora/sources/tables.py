"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` below a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed marketplace events, one row per JSON line received, with their landing file."""
    return read_table(spark, data_dir, "interactions")


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed JSON lines: file name, line number and text."""
    return read_table(spark, data_dir, "event_lines")


def read_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph snapshots published by live graph jobs, one nested row per publication."""
    return read_table(spark, data_dir, "graph_snapshots")


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small person table used by the batch demonstrations."""
    return read_table(spark, data_dir, "people")


def from_rows(spark: SparkSession, rows: list[tuple], columns: list[str] | str) -> DataFrame:
    """A small table from literal rows; types are inferred unless ``columns`` is a DDL schema."""
    return spark.createDataFrame(rows, columns)
