"""Sessions cut in time buckets and stitched equal sessions cut over whole timelines."""

from __future__ import annotations

import os

from agora.operators.sessions import sessions
from agora.sources.tables import read_interactions
from tests.conftest import spark_rows


def test_bucket_size_does_not_change_sessions(spark, data_root):
    events = read_interactions(spark, os.path.join(data_root, "odd"))
    fine = spark_rows(sessions(events, "30 minutes", bucket="5 minutes"))
    coarse = spark_rows(sessions(events, "30 minutes", bucket="3650 days"))
    assert fine == coarse and sum(fine.values()) > 0
