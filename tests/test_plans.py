"""Plan shapes: pushed filters, pruned columns, top-k, and no Python evaluation."""

from __future__ import annotations

import os

from agora.plans import graph, history, people


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_horizon_bound_reaches_the_scan(spark, data_root):
    plan = _plan(graph.vertex_degrees(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "file_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_projection_is_pruned_and_filter_pushed(spark, data_root):
    plan = _plan(people.people_names_over_30(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<name:string,age:bigint>" in plan
    assert "GreaterThan(age,30)" in plan
    folded = _plan(people.people_age_filter(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThan(age,30)" in folded and "true" not in folded.split("PushedFilters")[1].split("]")[0]


def test_top_k_is_planned_as_take_ordered(spark, data_root):
    plan = _plan(graph.top_central(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_hot_paths(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for df in (
        graph.vertex_degrees(spark, folder),
        graph.edge_display(spark, folder),
        history.sliding_action_counts(spark, folder),
        history.quarantine_invalid_events(spark, folder),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
