"""Batch demonstrations on the person table: grouped count, folded filter, pruned projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import relational
from agora.sources.tables import read_people


def people_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per city; cities compare exactly and null is one group."""
    return relational.group_count(read_people(spark, data_dir), "city", name="person_count")


def people_age_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """People older than ``20 + 10`` AND true; Catalyst folds both constants away."""
    return relational.threshold_filter(
        read_people(spark, data_dir), "age", F.lit(20) + F.lit(10), F.lit(True)
    ).select("name", "age", "city")


def people_names_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of people older than 30; only ``name`` and ``age`` are read."""
    return relational.filter_project(read_people(spark, data_dir), F.col("age") > 30, "name")
