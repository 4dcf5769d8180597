"""From raw documents to packed training sequences.

Four stages, each a function of ``(spark, docs, data_dir)`` that works on all
documents its predecessor kept. :func:`run` writes every stage's result as
Parquet below the session's checkpoint folder and reads it back for the next
one, so a lost executor never costs more than one stage.

1. ``quality_classifier`` drops documents that the learned ranking puts below
   its threshold.
2. ``quality_rules`` drops documents that fail the text rules or consist of
   boilerplate lines.
3. ``near_duplicates`` keeps one document of each near-duplicate group.
4. ``packing`` cuts and packs what is left into 2048-token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import jobs, packing, quality_ranking, quality_rules, simhash, tokens
from agora.llm.storage import stored


def _placed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with the place of each row in the stored files, which tells repeated ids apart, and its column."""
    name = "_at"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    stored_at = docs.metadataColumn("_metadata")
    return docs.withColumn(name, F.xxhash64(stored_at["file_path"], stored_at["row_index"])), name


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose learned quality score reaches the threshold."""
    score = quality_ranking.scorer(jobs.quality_ranking_model(spark, data_dir))
    return docs.where(score("text") >= jobs.QUALITY_THRESHOLD)


def quality_rules_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and are not made of boilerplate lines."""
    rows, at = _placed(docs)
    rows = rows.withColumn(at, F.struct("doc_id", at))  # the smallest id keeps a shared line
    rejected = quality_rules.judge(rows, key=at).where(~F.col("kept")).select(at).distinct()
    return rows.join(rejected, on=at, how="left_anti").drop(at)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    rows, at = _placed(docs)
    groups = simhash.near_duplicate_groups(rows, key=at)
    dropped = groups.where(F.col(at) != F.col("component_id")).select(at).distinct()
    return rows.join(dropped, on=at, how="left_anti").drop(at)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, tokens.vocabulary_path("byte_bpe_50k.tiktoken"), capacity=2048)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules_filter),
    ("near_duplicates", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
