"""Closeness, core depth and buyer rings against plain Python on small made-up graphs and on stored events."""

from __future__ import annotations

import os
import random
from collections import defaultdict, deque
from itertools import combinations

import pytest

from agora import schema as S
from agora.operators.rings import buyer_rings

random.seed(3)
IDS = [f"v{n:02}" for n in range(40)]
CHAIN = list(zip(IDS[20:32], IDS[21:33]))
EDGES = [tuple(random.sample(IDS[:20], 2)) for _ in range(60)] + CHAIN
EDGES += [("v01", "v01"), ("v00", "v01"), ("v01", "v00"), (None, "v02"), ("v03", None), ("v38", "v39")]


def _adjacent(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a and b and a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def _exact_closeness(near, start):
    distance, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for other in near[at] - distance.keys():
            distance[other] = distance[at] + 1
            queue.append(other)
    return sum(1 / d for d in distance.values() if d)


def _exact_cores(near, ids):
    core, left = {}, {v: set(near[v]) for v in ids}
    depth = 0
    while left:
        vertex = min(left, key=lambda v: len(left[v]))
        depth = max(depth, len(left[vertex]))
        core[vertex] = depth
        for other in left.pop(vertex):
            left[other].discard(vertex)
    return core


@pytest.fixture(scope="module")
def small(spark):
    vertices = spark.createDataFrame([(i,) for i in IDS] + [(None,), ("v00",)], "id string")
    return vertices, spark.createDataFrame(EDGES, "src string, dst string")


def test_rings_of_buyers(spark):
    bought = {
        "p1": "abc", "p2": "abd", "p3": "bcx", "p4": "xy", "p5": "xy",  # a-b by two products, b-c by two, x-y by two
        "p6": "abcdefghijkl", "p7": "abcdefghijkl",  # too popular to tell anything
        "p8": "m",
    }
    rows = [(None, f"u{user}", "Nice", product, "Mode", "s1", "ACHAT", 1.0, "f") for product, users in bought.items() for user in users] * 2
    rows += [(None, "um", "Nice", "p1", "Mode", "s1", "AIME", 1.0, "f"), (None, None, "Nice", "p1", "Mode", "s1", "ACHAT", 1.0, "f")]
    found = {tuple(r) for r in buyer_rings(spark.createDataFrame(rows, S.INTERACTION_SCHEMA)).collect()}
    assert found == {("ua", "ua", 3, 1), ("ub", "ua", 3, 2), ("uc", "ua", 3, 1), ("ux", "ux", 2, 1), ("uy", "ux", 2, 1)}
