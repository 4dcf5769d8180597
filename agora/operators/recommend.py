"""Product recommendations from shared demand and each user's own categories.

A product is scored for a user as a mix of two shares: how much of all demand
it draws, and how much of the demand of a category the user has touched. The
more products of a category a user knows, the more that category's own ranking
counts; a user with little history gets what is in demand overall.

Each product stands on two *shelves*, one with all products and one with its
category, ordered by demand. On one shelf the score falls with the place, so a
user who knows ``n`` products of a shelf finds its best ``k`` unknown ones among
the first ``n + k`` places. Looking up those places gives the exact top ``k``
with a number of rows that grows with the history, not with users times products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.ordered import global_place
from agora.session import work_root

# All users look at the first places of a shelf; those are held in this many copies.
FRONT_COPIES = 64
ALL = "all"


def touched_products(events: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs with the product's category as those events name it."""
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("action_type").isin(*S.ACTIONS)
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("product_cat").alias("category"))
    )


def _on_shelves(df: DataFrame, *columns: str) -> DataFrame:
    """Each row once on the shelf of all products and, if it has a category, once on that one."""
    own = F.concat(F.lit("category "), "category")
    return df.select(*columns, F.explode(F.array(F.lit(ALL), own)).alias("shelf")).where(F.col("shelf").isNotNull())


def _copies(place: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(F.lit(FRONT_COPIES) / place)).cast("int")


def recommend_products(events: DataFrame, k: int = 5, prior: float = 10.0) -> DataFrame:
    """The ``k`` best products that each user has not touched: user_id, rank, product_id, score.

    ``prior`` is the number of known products at which a user's own categories
    begin to outweigh overall demand. Scores compare within one user only; ties
    go to the smaller product id. Rows without user or product or with an
    unknown action are left out.
    """
    work_root(events.sparkSession)
    touched = touched_products(events).checkpoint()
    total = touched.count()
    demand = touched.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"), F.max("category").alias("category"))
    shelves = global_place(
        _on_shelves(demand, "product_id", "users"), [F.desc("users"), F.asc("product_id")], "place", ["shelf"]
    )
    shelf_users = shelves.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    front = shelves.join(shelf_users, on="shelf").select(
        "shelf",
        "place",
        F.explode(F.sequence(F.lit(0), _copies(F.col("place")) - 1)).alias("copy"),
        "product_id",
        (F.col("users") / F.lit(max(total, 1))).alias("share"),
        (F.col("users") / F.col("shelf_users")).alias("shelf_share"),
    )
    known = (
        _on_shelves(touched.drop("category").join(demand, on="product_id"), "user_id")
        .groupBy("user_id", "shelf")
        .agg(F.count(F.lit(1)).alias("known"))
    )
    looked_up = known.select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + k)).alias("place")
    ).withColumn("copy", F.pmod(F.xxhash64("user_id"), _copies(F.col("place"))).cast("int"))
    by_category = F.when(F.col("shelf") == ALL, 0.0).otherwise(F.col("known") * F.col("shelf_share"))
    offers = looked_up.join(front, on=["shelf", "place", "copy"]).select(
        "user_id", "product_id", (prior * F.col("share") + by_category).alias("score"), F.lit(False).alias("touched")
    )
    seen = touched.select("user_id", "product_id", F.lit(0.0).alias("score"), F.lit(True).alias("touched"))
    # A product found on both shelves has its whole score on the category's.
    new = (
        offers.unionByName(seen)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("touched").alias("touched"))
        .where(~F.col("touched"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_id", "score"
    )
