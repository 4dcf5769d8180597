"""Small relational building blocks: grouped counts, filters and projections.

They are written so that Catalyst folds constants (``20 + 10``), drops
always-true conjuncts, prunes unused columns and pushes predicates into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Row count per key; a null key is one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def threshold_filter(df: DataFrame, column: str, bound: Column, condition: Column | None = None) -> DataFrame:
    """Rows strictly above ``bound`` (a constant expression), AND a boolean condition; all columns kept."""
    predicate = F.col(column) > bound
    if condition is not None:
        predicate = predicate & condition
    return df.where(predicate)


def filter_project(df: DataFrame, predicate: Column, *columns: str) -> DataFrame:
    """Filter on one predicate and return only the named columns."""
    return df.where(predicate).select(*columns)


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Whole-row de-duplication over the named columns; nulls compare equal."""
    return (df.select(*columns) if columns else df).distinct()
