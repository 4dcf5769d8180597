"""Communities and rival sellers on small made-up graphs, against plain Python and plain searches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from agora import schema as S
from agora.operators import audiences
from agora.operators.audiences import closest_rivals

rng = random.Random(5)
GROUPS = [[f"g{g}v{n:02}" for n in range(12)] for g in range(5)]
# Dense groups, one link from each to the next, a group in two parts, and odd rows.
EDGES = [tuple(rng.sample(group, 2)) for group in GROUPS for _ in range(60)]
EDGES += [(a[0], b[0]) for a, b in zip(GROUPS, GROUPS[1:])]
EDGES += [("x1", "x2"), ("x2", "x1"), ("x2", "x3"), (None, "x1"), ("x3", None)]


def modularity(edges, community):
    inside, ends = 0, Counter()
    for a, b in edges:
        ends.update([community[a], community[b]])
        inside += community[a] == community[b]
    return inside / len(edges) - sum((n / 2 / len(edges)) ** 2 for n in ends.values())


@pytest.mark.parametrize("max_sellers", [1, 3, 50])
def test_rivals_do_not_depend_on_who_counts_as_regular(spark, max_sellers):
    users = [(f"u{n}", [f"s{s:02}" for s in rng.sample(range(14), rng.choice([1, 1, 2, 3, 9, 14]))]) for n in range(60)]
    users += [("twin1", ["t1", "t2", "t3"]), ("own", ["alone"])]
    rows = [(None, user, "Nice", "p1", "Mode", seller, "AIME", 1.0, "f") for user, sellers in users for seller in sellers]
    rows += rows[:30] + [(None, None, "Nice", "p1", "Mode", "s01", "AIME", 1.0, "f"), (None, "u1", "Nice", "p1", "Mode", None, "AIME", 1.0, "f")]
    audience = defaultdict(set)
    for user, sellers in users:
        for seller in sellers:
            audience[seller].add(user)
    expected = []
    for seller, own in audience.items():
        others = [(-len(own & theirs) / len(own | theirs), rival, len(own & theirs)) for rival, theirs in audience.items() if rival != seller and own & theirs]
        expected += [(seller, rank, rival, n, -overlap) for rank, (overlap, rival, n) in enumerate(sorted(others)[:5], 1)]
    found = closest_rivals(spark.createDataFrame(rows, S.INTERACTION_SCHEMA), max_sellers=max_sellers)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_a_busy_user_is_sent_once_per_pair_of_blocks(spark):
    """Not once per pair of its sellers, whose number grows with their square."""
    rows = [(None, f"u{n}", "Nice", "p1", "Mode", f"s{s:03}", "AIME", 1.0, "f") for n in range(3) for s in range(200)]
    seen = spark.createDataFrame(rows, S.INTERACTION_SCHEMA).select("seller_id", "user_id")
    sellers = audiences._in_blocks(seen, 100).cache()
    blocks = sellers.select("block").distinct().count()
    assert max(r["count"] for r in sellers.groupBy("block").count().collect()) <= 100
    assert audiences._shared_users(seen, sellers).count() == 3 * blocks * (blocks + 1) // 2 <= 30
    found = closest_rivals(spark.createDataFrame(rows, S.INTERACTION_SCHEMA), rivals=2, max_sellers=100).where("seller_id = 's150'")
    assert sorted(tuple(r) for r in found.collect()) == [("s150", 1, "s000", 3, 1.0), ("s150", 2, "s001", 3, 1.0)]
