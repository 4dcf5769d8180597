"""Written intermediate results, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agora.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
