"""Corpus preparation jobs over the tables of a data folder.

Each job is a thin function of ``(spark, data_dir)``: it reads its table,
applies one operator with production parameters and returns the columns that
reports and comparisons need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    html_text,
    language_id,
    license_scan,
    packing,
    phrases,
    quality_ranking,
    quality_rules,
    secret_scan,
    simhash,
    target_sampling,
    tokens,
    topk,
)
from agora.sources.tables import read_table

# Published score from which on a document counts as good.
QUALITY_THRESHOLD = 0.7


def fold(folds: int) -> Column:
    """Fold of a document by a checksum of its id, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_ranking_model(spark: SparkSession, data_dir: str) -> quality_ranking.Ranking:
    """The quality ranking learned from the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(fold(4) != 2)
    return quality_ranking.learn(
        read_table(spark, data_dir, "documents"), labels.select("doc_id", (F.col("quality") == 1).alias("good")), "good"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document; ``held_out`` marks those never learned from."""
    score = quality_ranking.scorer(quality_ranking_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", (fold(4) == 2).alias("held_out"), score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in 2048-token training sequences."""
    ranks = tokens.vocabulary_path("byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), ranks, capacity=2048)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    ranks = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return tokens.round_trip_digests(read_table(spark, data_dir, "documents"), ranks)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, two differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, max_bits=2)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).withColumnsRenamed(
        {"n_phrases": "n_base", "phrase_labels": "base_labels"}
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict for every document, boilerplate lines of its source included."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), host="source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those never learned from."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", fold(5) == 0)
    models = language_id.learn(documents.where(~F.col("held_out")))
    return language_id.identify_languages(documents, models, "doc_id", "held_out")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth id, over all vectors."""
    vectors = topk.quantised(read_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where(F.col("id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    model = html_text.TreeModel.fit(html_text.layout_examples())
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"), model, "page_id", "url")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark texts, drawn by importance."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return target_sampling.draw_like_target(documents, benchmark, percent=10, longest=1, buckets=10_000, seed=2024)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words of each language that hold together best."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), longest=4, min_count=30, covered_percent=80, top=2000)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials and random strings in every document."""
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    forms = secret_scan.named_spans(F.filter(spans, lambda s: s["kind"] < 3))
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(forms.cast("binary"), 256).alias("base_sha256"),
        secret_scan.named_spans(spans).alias("spans"),
    )
