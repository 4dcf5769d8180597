"""Data quality: domain checks, de-duplication, conflicts and lateness.

Incoming events are dirty: nulls, unknown or mis-cased actions, ids without
their type prefix, repeated events (double submissions, files delivered
twice), users reported in several cities, products at several prices, and
late rows. These operators measure or repair that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import canonical_text, interval
from agora.operators.ordered import exclusive_prefix_max

# Ids: the type prefix followed by ASCII digits only.
USER_ID_PATTERN = r"^usr_[0-9]+\z"
SELLER_ID_PATTERN = r"^sel_[0-9]+\z"
PRODUCT_ID_PATTERN = r"^prod_[0-9]+\z"


def _fails(check: Column) -> Column:
    """A check that is null (unknown) counts as failed."""
    return ~F.coalesce(check, F.lit(False))


def invalid_reason(
    ts: Column | None = None,
    user: Column | None = None,
    product: Column | None = None,
    seller: Column | None = None,
    action: Column | None = None,
    price: Column | None = None,
) -> Column:
    """The first domain check an event fails, or null when it passes them all.

    Order: missing time, missing id, malformed id, unknown action, price
    missing or not above zero.
    """
    ts = F.col("timestamp") if ts is None else ts
    user = F.col("user_id") if user is None else user
    product = F.col("product_id") if product is None else product
    seller = F.col("seller_id") if seller is None else seller
    action = F.col("action_type") if action is None else action
    price = F.col("price") if price is None else price
    good_ids = user.rlike(USER_ID_PATTERN) & seller.rlike(SELLER_ID_PATTERN) & product.rlike(PRODUCT_ID_PATTERN)
    return (
        F.when(ts.isNull(), F.lit("missing_time"))
        .when(user.isNull() | product.isNull() | seller.isNull(), F.lit("missing_id"))
        .when(_fails(good_ids), F.lit("bad_id"))
        .when(_fails(action.isin(*S.ACTIONS)), F.lit("bad_action"))
        .when(_fails(price > F.lit(0)), F.lit("bad_price"))
    )


def with_reason(events: DataFrame) -> DataFrame:
    """Events with a ``reason`` column: null for valid rows."""
    return events.withColumn("reason", invalid_reason())


def split_by_validity(events: DataFrame) -> DataFrame:
    """Events with their ``reason`` and a ``table`` column naming their destination.

    Valid rows go to ``clean`` (reason null), failing rows to ``quarantine``;
    written partitioned by ``table``, both tables come from one pass.
    """
    checked = with_reason(events)
    return checked.withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (the eight fields, nulls equal).

    Keeps the smallest landing file among the copies and the number of
    copies. Partial aggregation collapses a heavily repeated event within
    each task before the shuffle.
    """
    return events.groupBy(*S.EVENT_FIELDS).agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("copies")
    )


def user_city_conflicts(events: DataFrame) -> DataFrame:
    """Users reported with two or more distinct non-null cities."""
    per_city = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "user_city").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_city.groupBy("user_id")
        .agg(F.count("user_city").alias("city_count"), F.sum("n").cast("long").alias("events"))
        .where(F.col("city_count") >= 2)
    )


def product_price_conflicts(events: DataFrame) -> DataFrame:
    """Products seen at several prices or from several sellers."""
    offers = events.where(F.col("product_id").isNotNull()).groupBy("product_id", "seller_id", "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        offers.groupBy("product_id")
        .agg(
            F.count_distinct("price").alias("price_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where((F.col("price_count") > 1) | (F.col("seller_count") > 1))
    )


def late_event_report(events: DataFrame, delay: str = S.DEFAULT_DELAY, batch_col: str = "file_name") -> DataFrame:
    """Per arriving file: rows later than the watermark left by earlier files.

    Files arrive in name order. A file's watermark is the greatest timestamp
    of all earlier files minus ``delay``. The per-file maxima are combined
    with a range-partitioned running maximum, and late rows are counted in a
    second pass that joins each row to its file's watermark.
    """
    files = events.groupBy(batch_col).agg(F.max("timestamp").alias("_file_max"))
    marks = exclusive_prefix_max(files, [batch_col], F.col("_file_max"), "_earlier_max").select(
        batch_col, (F.col("_earlier_max") - interval(delay)).alias("watermark")
    )
    late = F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))
    return (
        events.select(batch_col, "timestamp")
        .join(marks, on=batch_col, how="inner")
        .groupBy(batch_col, "watermark")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        .select(batch_col, "watermark", "rows", "late_rows")
    )


def city_variants(events: DataFrame) -> DataFrame:
    """Per canonical city: how many raw spellings were sent, events and distinct users.

    Rows are first reduced to distinct (raw city, user) pairs with their
    counts, so the spelling fold runs once per pair rather than per event.
    A null city is one group.
    """
    pairs = events.groupBy("user_city", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.withColumn("city", canonical_text(F.col("user_city")))
        .groupBy("city")
        .agg(
            F.count_distinct("user_city").alias("spellings"),
            F.sum("n").cast("long").alias("events"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Per (product, seller, price) offer: first and last time seen, and its events.

    A repriced product or one sold by a second seller shows several rows,
    one per offer edge of the graph. Rows without a product are left out;
    null sellers and prices are values like any other.
    """
    return (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "seller_id", "price")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
        )
    )
