"""Shared fixtures: one local Spark session, the data folders, and comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from agora.session import build_session, checkpoint_root

TABLES = ("interactions", "event_lines", "graph_snapshots", "people", "events", "part", "lineitem", "orders",
          "customer", "nation")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "agora-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(session) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agora-test-ckpt-"))
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples with rounded floats and naive UTC times."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalise([tuple(r) for r in df.collect()])


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
