"""PageRank and connected components against brute-force computations on small graphs."""

from __future__ import annotations

import random

import numpy as np

from agora.operators.centrality import connected_components, pagerank

# Made-up graph: random edges with parallels, self loops, null ends and a dangling vertex.
random.seed(7)
IDS = [f"v{i}" for i in range(15)]
EDGES = [(random.choice(IDS[:12]), random.choice(IDS[:12])) for _ in range(40)]
EDGES += [("v1", "v2"), ("v1", "v2"), ("v3", "v3"), (None, "v4"), ("v5", None), ("v13", "v14")]


def _frames(spark):
    vertices = spark.createDataFrame([(i,) for i in IDS] + [(None,)], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    return vertices, edges


def test_pagerank_matches_power_iteration(spark):
    vertices, edges = _frames(spark)
    got = {r.id: r.pagerank for r in pagerank(vertices, edges).collect()}
    n = len(IDS)
    index = {v: i for i, v in enumerate(IDS)}
    weights = np.zeros((n, n))
    for src, dst in EDGES:
        if src and dst:
            weights[index[dst], index[src]] += 1
    out = weights.sum(axis=0)
    transition = np.divide(weights, out, where=out > 0, out=np.zeros_like(weights))
    pr = np.full(n, 1 / n)
    for _ in range(3000):
        pr = 0.15 / n + 0.85 * (transition @ pr + pr[out == 0].sum() / n)
    assert set(got) == set(IDS)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - pr[index[v]]) for v in IDS) < 1e-9


def test_components_match_union_find(spark):
    vertices, edges = _frames(spark)
    parent = {v: v for v in IDS}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for src, dst in EDGES:
        if src and dst:
            a, b = find(src), find(dst)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in IDS:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.id: (r.component, r.component_size) for r in connected_components(vertices, edges).collect()}
    assert got == expected
