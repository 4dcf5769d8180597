"""Recommendations equal a full scoring of all new products, and find products that users turned to next."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators.ordered import global_place
from agora.operators.recommend import recommend_products
from agora.sources.tables import read_interactions

CATEGORIES = {"a": "Deco", "b": "Deco", "c": "Deco", "d": "Textile", "e": "Textile", "f": None, "g": "Loisirs"}


def _events(spark, pairs):
    rows = [(user, product, CATEGORIES.get(product), action) for user, product, action in pairs]
    return spark.createDataFrame(rows, "user_id string, product_id string, product_cat string, action_type string")


def _full_scoring(pairs, k, prior):
    touched = {(u, p) for u, p, action in pairs if u and p and action in ("AIME", "VOUT", "ACHAT")}
    demand, own = Counter(p for _, p in touched), defaultdict(set)
    for user, product in touched:
        own[user].add(product)
    per_category = Counter()
    for product, users in demand.items():
        per_category[CATEGORIES[product]] += users
    out = set()
    for user, products in own.items():
        known = Counter(CATEGORIES[p] for p in products)
        scored = []
        for product in set(demand) - products:
            category = CATEGORIES[product]
            share = known[category] * demand[product] / per_category[category] if category else 0
            scored.append((-(prior * demand[product] / len(touched) + share), product))
        out |= {(user, rank, p, round(-s, 9)) for rank, (s, p) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_equals_scoring_every_new_product(spark):
    users = [f"u{n}" for n in range(12)]
    pairs = [(u, p, "AIME") for i, u in enumerate(users) for j, p in enumerate(CATEGORIES) if (i * 7 + j * j) % 5 < 2]
    pairs += [("all", p, "ACHAT") for p in CATEGORIES] + pairs[:4]
    pairs += [(None, "a", "AIME"), ("u0", None, "VOUT"), ("u0", "g", "aime"), ("u1", "g", None)]
    for k, prior in ((2, 10.0), (5, 1.0)):
        found = recommend_products(_events(spark, pairs), k, prior).collect()
        assert {(r.user_id, r.rank, r.product_id, round(r.score, 9)) for r in found} == _full_scoring(pairs, k, prior)
    assert recommend_products(_events(spark, pairs).limit(0)).count() == 0


def test_finds_the_next_product_of_held_out_users(spark, data_root):
    events = read_interactions(spark, os.path.join(data_root, "sf0.01")).where("user_id is not null and product_id is not null")
    newest = Window.partitionBy("user_id").orderBy(F.desc("timestamp"), "product_id")
    last = events.withColumn("n", F.row_number().over(newest)).where("n = 1").select("user_id", "product_id")
    lists = recommend_products(events.join(last, on=["user_id", "product_id"], how="left_anti")).cache()
    users, products = lists.select("user_id").distinct().count(), events.select("product_id").distinct().count()
    assert lists.join(last, on=["user_id", "product_id"]).count() > 10 * users * 5 / products
    per_user = lists.groupBy("user_id").agg(F.collect_set("product_id").alias("products"))
    assert per_user.select(F.array_sort("products")).distinct().count() > users / 10


def test_places_in_groups_larger_than_a_range(spark):
    rows = spark.range(1000).select((F.col("id") % 3 == 0).alias("g"), (F.col("id") * 7919 % 1009).alias("v"))
    placed = global_place(rows, [F.desc("v")], "place", ["g"], partitions=7)
    expected = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v")))
    assert placed.count() == 1000 and placed.withColumn("e", expected).where("e != place").count() == 0
