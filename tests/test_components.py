"""Component labels: long chains finish in few rounds, and a limit that is hit is an error."""

from __future__ import annotations

import random

import pytest

from agora.operators.components import component_labels


def _chain(spark, n):
    ids = list(range(n))
    random.Random(7).shuffle(ids)
    return spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")


def test_a_randomly_labelled_path_is_one_component(spark):
    rows = component_labels(_chain(spark, 1000), max_rounds=24).collect()
    assert len(rows) == 1000
    assert {r.component for r in rows} == {0}


def test_too_few_rounds_raise(spark):
    with pytest.raises(RuntimeError):
        component_labels(_chain(spark, 200), max_rounds=1)


def test_loops_and_null_ends_link_nothing(spark):
    pairs = spark.createDataFrame([("a", "a"), ("b", None), (None, "c"), ("e", "d"), ("d", "e")], "src string, dst string")
    assert {tuple(r) for r in component_labels(pairs).collect()} == {("d", "d"), ("e", "d")}


def test_no_pairs_give_no_rows(spark):
    assert component_labels(spark.createDataFrame([], "src long, dst long")).count() == 0
