"""The corpus pipeline on the small odd tables: stages keep columns and drop what they should."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from agora.llm.storage import stored


def test_stages_in_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
            assert 0.5 * counts[-2] < counts[-1] < counts[-2]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_keep_columns_that_share_internal_names(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(300)
    for name in ("_AT", "_metadata", "kept", "component_id", "bits", "score", "_row", "length"):
        docs = docs.withColumn(name, F.lit("own"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, stored(docs, "named"), folder), name)
        if name != "packing":
            assert docs.columns == columns and docs.where("_AT = 'own' and kept = 'own'").count() == docs.count() > 0
    assert docs.count() > 0


def test_stages_on_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = stored(spark.read.parquet(f"{folder}/documents.parquet").limit(0), "empty")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.count() == 0
