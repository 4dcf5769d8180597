"""Jobs over the whole event history: windows, funnels, quality and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import activity, history, propensity, quality, recommend, sessions, sketches, windows
from agora.session import ensure_utc, new_work_dir, work_root
from agora.sources.tables import read_interactions


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_interactions(spark, data_dir)


def sliding_action_counts(
    spark: SparkSession, data_dir: str, size: str = S.DEFAULT_WINDOW, slide: str = S.DEFAULT_SLIDE
) -> DataFrame:
    """Events per action over sliding windows, the batch form of the live counts."""
    return windows.sliding_action_counts(_events(spark, data_dir), size, slide)


def hourly_action_counts(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Events per action per tumbling window (an hour by default)."""
    return windows.tumbling_action_counts(_events(spark, data_dir), size)


def latest_windows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent (window, action) count rows."""
    return windows.latest_windows(_events(spark, data_dir), n)


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The like, intent and purchase funnel per product."""
    return history.product_action_counts(_events(spark, data_dir))


def seller_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, intents, purchases, products and sales value per seller over the whole history."""
    return history.seller_funnel(_events(spark, data_dir))


def category_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like-to-intent and intent-to-purchase conversion per UTC day and product category."""
    return history.category_daily_funnel(_events(spark, data_dir))


def session_activity(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """User sessions split by ``gap`` of inactivity, with events, purchases and conversion."""
    return sessions.sessions(_events(spark, data_dir), gap)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per product and action."""
    return sketches.approx_product_reach(_events(spark, data_dir))


def daily_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph KPIs per UTC day."""
    return history.daily_graph_stats(_events(spark, data_dir))


def batch_has_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving file, whether it holds a timed event."""
    return activity.batch_has_events(_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, delay: str = S.DEFAULT_DELAY) -> DataFrame:
    """Per arriving file, the rows behind the lateness allowance."""
    return quality.late_event_report(_events(spark, data_dir), delay)


def user_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reported with more than one city."""
    return quality.user_city_conflicts(_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's offers over time: first and last seen per seller and price."""
    return quality.price_history(_events(spark, data_dir))


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical cities with their number of raw spellings, events and users."""
    return quality.city_variants(_events(spark, data_dir))


def product_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen at several prices or from several sellers."""
    return quality.product_price_conflicts(_events(spark, data_dir))


def quarantine_invalid_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write valid events to ``table=clean`` and failing ones to ``table=quarantine``; return the quarantine.

    Each outcome is written by a scan of its own. Splitting them in one write
    would sort the rows of every task by outcome, which takes memory for all of them.
    """
    out = output_dir or new_work_dir(spark, "quarantine")
    split = quality.split_by_validity(_events(spark, data_dir))
    for table in ("clean", "quarantine"):
        split.where(F.col("table") == table).drop("table").write.mode("overwrite").parquet(f"{out}/table={table}")
    return spark.read.schema(split.schema).parquet(out).where(F.col("table") == "quarantine").drop("table")


def dedupe_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one row per distinct event, with its copies, to a table and return it."""
    out = output_dir or new_work_dir(spark, "dedupe")
    quality.dedupe_events(_events(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of each liked or wanted, not yet bought, (user, product) pair."""
    work_root(spark)
    return propensity.purchase_propensity(_events(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who bought a product at least twice, and the time between first and last purchase."""
    return history.repeat_purchases(_events(spark, data_dir))


def seller_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's share of purchases and purchase value per UTC day and product category."""
    return history.seller_share_daily(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new users who are active again in every later week."""
    return history.retention_cohorts(_events(spark, data_dir))


def intent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every intent to buy, whether a like came before and when the purchase followed."""
    return history.intent_outcomes(_events(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products each user is most likely to turn to next, none touched before."""
    return recommend.recommend_products(_events(spark, data_dir), k)
