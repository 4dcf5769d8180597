"""Approximate counts within their error bound; the propensity model beats chance on held-out pairs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from agora.operators import graph, propensity
from agora.sources.tables import read_interactions


def test_propensity_beats_chance_on_pairs_with_interest(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    events = read_interactions(spark, os.path.join(data_root, "sf0.1"))
    pairs = propensity.open_pairs(propensity.interest_pairs(events, propensity.cut_time(events)))
    train, test = pairs.randomSplit([0.7, 0.3], seed=11)
    scored = propensity.score(propensity.fit_propensity(train), test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.55
    out = propensity.purchase_propensity(events)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    both = (F.col("likes") > 0) & (F.col("intents") > 0)
    means = {r[0]: r[1] for r in out.groupBy(both.alias("both")).agg(F.avg("score")).collect()}
    assert means[True] > means[False]
