"""Purchase propensity: which liked or wanted products a user will go on to buy.

The history is cut at a time. What a user liked and wanted before the cut
describes an *open* pair of user and product, one not bought yet; whether a
purchase follows after the cut is its label. So a feature never knows what
happened later, and a purchase without any interest before it teaches
nothing. A logistic regression (Spark ML, distributed L-BFGS) learns the
weights; the pairs open at the end of the history are then scored.

Features come from one aggregate per pair and one per product over the pair
table, so the work is linear in the events and the model size is fixed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S

FEATURES = ("log_likes", "log_intents", "both", "days_since_last", "product_purchase_rate", "log_product_pairs")


def interest_pairs(events: DataFrame, until: Column | None = None) -> DataFrame:
    """Per (user, product) with a like or intent before ``until``: counts, features and ``label``.

    ``purchases`` counts purchases before the cut, ``label`` tells whether one
    follows. Rows with a null id or time or an unknown action are left out.
    """
    known = events.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("action_type").isin(*S.ACTIONS)
    )
    until = F.lit(None).cast("timestamp") if until is None else until
    before = F.coalesce(F.col("timestamp") < until, F.lit(True))
    action = F.col("action_type")
    pairs = known.groupBy("user_id", "product_id").agg(
        F.count_if(before & (action == S.ACTION_LIKE)).alias("likes"),
        F.count_if(before & (action == S.ACTION_INTENT)).alias("intents"),
        F.count_if(before & (action == S.ACTION_PURCHASE)).alias("purchases"),
        F.count_if(~before & (action == S.ACTION_PURCHASE)).alias("later"),
        F.max(F.when(before, F.col("timestamp"))).alias("last"),
    )
    interested = pairs.where((F.col("likes") > 0) | (F.col("intents") > 0))
    per_product = interested.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_pairs"), F.count_if(F.col("purchases") > 0).alias("p_bought")
    )
    end = F.coalesce(until, F.lit(known.agg(F.max("timestamp")).first()[0]))
    return interested.join(per_product, on="product_id").select(
        "user_id",
        "product_id",
        "likes",
        "intents",
        "purchases",
        (F.col("later") > 0).cast("double").alias("label"),
        F.log1p("likes").alias("log_likes"),
        F.log1p("intents").alias("log_intents"),
        ((F.col("likes") > 0) & (F.col("intents") > 0)).cast("double").alias("both"),
        ((F.unix_micros(end) - F.unix_micros("last")) / 86_400e6).alias("days_since_last"),
        ((F.col("p_bought") + 1) / (F.col("p_pairs") + 20)).alias("product_purchase_rate"),
        F.log1p("p_pairs").alias("log_product_pairs"),
    )


def open_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that were liked or wanted but not bought before the cut."""
    return pairs.where(F.col("purchases") == 0)


def cut_time(events: DataFrame, share: float = 0.6) -> Column:
    """The event time that ``share`` of the events lie before."""
    micros = events.where(F.col("timestamp").isNotNull()).agg(
        F.percentile_approx(F.unix_micros("timestamp"), share, 1000)
    ).first()[0]
    return F.timestamp_micros(F.lit(micros))


def fit_propensity(features: DataFrame, reg: float = 0.001, max_iter: int = 50) -> PipelineModel:
    """Logistic regression of the purchase label on the pair features."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[assembler, model]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Purchase probability of each pair."""
    return model.transform(features).withColumn("score", vector_to_array("probability").getItem(1))


def purchase_propensity(events: DataFrame) -> DataFrame:
    """Learn at the cut, then score the pairs open at the end: user, product, likes, intents, score."""
    learned = open_pairs(interest_pairs(events, cut_time(events))).persist()
    try:
        model = fit_propensity(learned)
    finally:
        learned.unpersist()
    return score(model, open_pairs(interest_pairs(events))).select("user_id", "product_id", "likes", "intents", "score")
