"""Streaming removal of repeated events with bounded state.

Two rows are the same event when their eight event fields are equal. What
bounds the state is *arrival*, the modification time of the landed file, not
the event's own time: each event is remembered for one lateness allowance
after it arrived. So a late event is as safe as a punctual one, and so is one
without a time; only repeats that arrive within the allowance are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S

ARRIVAL = "_metadata.file_modification_time"


def dedupe_stream(stream: DataFrame, delay: str = S.DEFAULT_DELAY, arrival: str = ARRIVAL) -> DataFrame:
    """Events without repeats that arrive within ``delay`` of the first copy."""
    return (
        stream.withColumn("_arrival", F.col(arrival))
        .withWatermark("_arrival", delay)
        .dropDuplicatesWithinWatermark(list(S.EVENT_FIELDS))
        .drop("_arrival")
    )
