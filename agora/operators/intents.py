"""Intents to buy that no purchase has answered in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S

PAIR = ("user_id", "product_id")


def intents_and_purchases(events: DataFrame) -> DataFrame:
    """Distinct ``user_id``, ``product_id``, ``timestamp`` and ``action_type`` of intents and purchases."""
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
    chosen = F.col("action_type").isin(S.ACTION_INTENT, S.ACTION_PURCHASE)
    return events.where(known & chosen).select(*PAIR, "timestamp", "action_type").distinct()


def unanswered_intents(steps: DataFrame, wait_seconds: int = 86_400) -> DataFrame:
    """Intents whose user does not buy the product up to the deadline, that moment included."""
    from_now = Window.partitionBy(*PAIR).orderBy("timestamp").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    bought = F.when(F.col("action_type") == S.ACTION_PURCHASE, F.col("timestamp"))
    deadline = F.timestamp_micros(F.unix_micros("timestamp") + wait_seconds * 1_000_000)
    return (
        steps.withColumn("_bought", F.min(bought).over(from_now))
        .withColumn("deadline", deadline)
        .where((F.col("action_type") == S.ACTION_INTENT) & (F.col("_bought").isNull() | (F.col("_bought") > F.col("deadline"))))
        .select(*PAIR, F.col("timestamp").alias("intent_time"), "deadline")
    )
