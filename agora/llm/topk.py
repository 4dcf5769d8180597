"""Exact top-k inner-product search by a three-phase uniform threshold.

The coordinates of every vector are dealt to ``slices`` lists, each of which
knows only its part of a score. For each query:

1. **Gather** the best entries of every list, add up their whole scores, and
   keep the k-th best of those as a cutoff. At least k vectors reach it, so
   nothing below it can be in the result.
2. **Collect** every vector that reaches ``cutoff / slices`` in some list. A
   vector that stays below that share in all lists stays below the cutoff.
3. **Resolve** the whole scores of the collected vectors exactly and rank them.

Vectors and queries travel in packed blocks, and each pair of blocks is one
row, so a task holds two blocks and the scores between them however many
vectors there are. Scores are integers and exact.

Defined results: vectors that are null, empty or hold a null or non-finite
component take no part; a repeated id counts once, with its smallest vector;
vectors of different lengths compare over their common components; equal scores
rank by smaller id; a query never finds its own id; with fewer than k
candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.storage import stored

LOWEST = -(2**62)
# Every product and sum below this is exact in double precision.
EXACT = 2.0**53


def quantised(vectors: DataFrame, factor: float = 64.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and integer ``components``: each component times ``factor``, rounded down."""
    as_double = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
        .select(F.col(key).cast("long").alias("id"), F.transform(as_double, lambda x: F.floor(x * factor)).alias("components"))
        .groupBy("id")
        .agg(F.min("components").alias("components"))
    )


def _packed(vectors: DataFrame, per_block: int, prefix: str) -> DataFrame:
    """Vectors in blocks of at most ``per_block`` rows, with the cutoffs that queries carry."""
    with_cutoff = "cutoff" in vectors.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, per_block):
                part = batch.slice(at, per_block)
                components = part.column(1).to_pylist()
                matrix = np.zeros((len(components), max(map(len, components))), np.int64)
                for row, values in enumerate(components):
                    matrix[row, : len(values)] = values
                block = {
                    f"{prefix}_ids": [part.column(0).to_numpy(zero_copy_only=False).tobytes()],
                    f"{prefix}_rows": [matrix.tobytes()],
                }
                if with_cutoff:
                    block["cutoffs"] = [part.column(2).to_numpy(zero_copy_only=False).tobytes()]
                yield pa.RecordBatch.from_pydict(block)

    blocks = max(1, -(-vectors.count() // per_block))
    schema = f"{prefix}_ids binary, {prefix}_rows binary" + (", cutoffs binary" if with_cutoff else "")
    return stored(vectors.repartition(blocks).mapInArrow(pack, schema), f"{prefix}-blocks")


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in double precision where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _list_scores(row: dict, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a pair of blocks and, per list, the scores between them."""
    query_ids, vector_ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["vector_ids"], np.int64)
    queries = np.frombuffer(row["query_rows"], np.int64).reshape(len(query_ids), -1)
    vectors = np.frombuffer(row["vector_rows"], np.int64).reshape(len(vector_ids), -1)
    width = min(queries.shape[1], vectors.shape[1])
    bounds = [width * i // slices for i in range(slices + 1)]
    lists = [_products(queries[:, a:b], vectors[:, a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return query_ids, vector_ids, np.stack(lists)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One pair of blocks at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    slices: int = 2,
    vectors_per_block: int = 4096,
    queries_per_block: int = 512,
) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``id`` and integer ``components`` (see :func:`quantised`).
    """
    blocks = _packed(vectors, vectors_per_block, "vector")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            query_ids, vector_ids, lists = _list_scores(row, slices)
            whole = lists.sum(0)
            whole[query_ids[:, None] == vector_ids[None, :]] = LOWEST
            taken = min(k + 1, len(vector_ids))
            heads = np.argpartition(-lists, taken - 1, axis=2)[:, :, :taken]
            seen = np.zeros(whole.shape, bool)
            for head in heads:
                np.put_along_axis(seen, head, True, axis=1)
            best = -np.sort(-np.where(seen, whole, LOWEST), axis=1)[:, :k]
            at, column = np.nonzero(best > LOWEST)
            yield pa.RecordBatch.from_pydict({"id": query_ids[at], "score": best[at, column]})

    # Whole blocks meet, never single rows: each pair of blocks is one row of the plan.
    gathered = blocks.crossJoin(_packed(queries, queries_per_block, "query")).mapInArrow(gather, "id long, score long")
    by_score = Window.partitionBy("id").orderBy(F.desc("score"))
    kth = gathered.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k)
    cutoffs = kth.groupBy("id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff"))
    informed = queries.join(cutoffs, on="id", how="left").select("id", "components", F.coalesce("cutoff", F.lit(LOWEST)).alias("cutoff"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            query_ids, vector_ids, lists = _list_scores(row, slices)
            cutoff = np.frombuffer(row["cutoffs"], np.int64)
            share = -(-cutoff // slices)
            query, vector = np.nonzero((lists >= share[None, :, None]).any(0))
            score = lists[:, query, vector].sum(0)
            resolved = (score >= cutoff[query]) & (query_ids[query] != vector_ids[vector])
            yield pa.RecordBatch.from_pydict({
                "query_id": query_ids[query[resolved]], "vec_id": vector_ids[vector[resolved]], "score": score[resolved]
            })

    found = blocks.crossJoin(_packed(informed, queries_per_block, "query")).mapInArrow(
        collect, "query_id long, vec_id long, score long"
    )
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
