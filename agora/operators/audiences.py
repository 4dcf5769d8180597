"""Sellers that compete for the same users, by the overlap of their audiences.

The overlap of two audiences is the number of users in both divided by the
number in at least one. Every user of several sellers adds one to all pairs of
them, so a few very busy users give most of the pairs. These are therefore never
written as rows:

1. Sellers are dealt to blocks of limited size.
2. Each user's sellers are sent, as short lists, to every pair of blocks that
   holds two of them.
3. A pair of blocks counts its users in a matrix of its sellers, and passes on
   only the closest rivals of each seller. The closest of these are the result.

The rows sent grow with the users and the number of blocks, and a matrix never
exceeds the square of a block. All pairs with a shared user are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.components import RoundStore

# Pairs of sellers that are added to a matrix at once.
PAIRS_AT_ONCE = 2_000_000
# Sellers whose rivals are compared at once.
SELLERS_AT_ONCE = 256
FOUND = "seller_id string, rival_id string, shared_users long, overlap double"


def _in_blocks(seen: DataFrame, max_sellers: int) -> DataFrame:
    """Each seller with its ``audience``, its ``block`` of at most ``max_sellers`` and its ``place`` there, by id."""
    sizes = RoundStore(seen.sparkSession, "audience-sizes").put(seen.groupBy("seller_id").agg(F.count(F.lit(1)).alias("audience")))
    parts = 1 + int(1.1 * sizes.count() / max_sellers)  # a little room, so that few parts need a second block
    part = F.pmod(F.xxhash64("seller_id"), F.lit(parts)).cast("int")
    at = F.row_number().over(Window.partitionBy("part").orderBy("seller_id")) - 1
    return sizes.withColumn("part", part).withColumn("at", at).select(
        "seller_id", "audience",
        (F.col("part") + parts * F.floor(F.col("at") / max_sellers)).cast("int").alias("block"),
        (F.col("at") % max_sellers).alias("place"),
    )


def _shared_users(seen: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each user and pair of blocks ``a``, ``b`` with two of its sellers, their places in both blocks."""
    lists = (
        seen.join(sellers.select("seller_id", "block", "place"), on="seller_id")
        .repartition("user_id")
        .groupBy("user_id", "block").agg(F.collect_list("place").alias("places"))
        .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("block", "places"))).alias("of"))
        .where((F.size("of") > 1) | (F.size(F.col("of")[0]["places"]) > 1))
    )
    pairs = F.flatten(F.transform("of", lambda one, at: F.transform(
        F.slice("of", at + 1, F.size("of")),
        lambda other: F.struct(one["block"].alias("a"), other["block"].alias("b"), one["places"].alias("of_a"), other["places"].alias("of_b")))))
    return lists.select(F.inline(pairs))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    chunks = column.chunks
    return (
        np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]).astype(np.int64),
        np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in chunks]).astype(np.int64),
    )


def _count_shared(users: pa.Table, shape: tuple[int, int]) -> np.ndarray:
    """Matrix of the users shared by each seller of one block and each of the other."""
    counts = np.zeros(shape[0] * shape[1], np.int32)
    (one, n_one), (other, n_other) = _lists(users["of_a"]), _lists(users["of_b"])
    partners = np.repeat(n_other, n_one)  # of every value of ``one``
    starts = np.repeat(np.cumsum(n_other) - n_other, n_one)
    before = np.concatenate([[0], np.cumsum(partners)])
    begin = 0
    while begin < len(one):
        end = max(begin + 1, int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE, "right")) - 1)
        n = partners[begin:end]
        at = np.arange(before[end] - before[begin]) + np.repeat(starts[begin:end] - (before[begin:end] - before[begin]), n)
        np.add.at(counts, np.repeat(one[begin:end] * shape[1], n) + other[at], np.int32(1))
        begin = end
    return counts.reshape(shape)


def _closest_of(counts: np.ndarray, own: pa.Table, others: pa.Table, rivals: int) -> Iterator[pa.Table]:
    """The ``rivals`` greatest overlaps of each seller of ``own``; ties go to the smaller rival id."""
    audience, theirs = own["audience"].to_numpy(), others["audience"].to_numpy()
    for begin in range(0, len(audience), SELLERS_AT_ONCE):
        shared = counts[begin : begin + SELLERS_AT_ONCE]
        overlap = shared / (audience[begin : begin + SELLERS_AT_ONCE, None] + theirs - shared)
        row = np.arange(len(shared))
        for _ in range(rivals):
            best = overlap.argmax(axis=1)  # the first of equal ones
            value = overlap[row, best]
            some = value > 0
            yield pa.table({
                "seller_id": own["seller_id"].take(pa.array(begin + row[some])),
                "rival_id": others["seller_id"].take(pa.array(best[some])),
                "shared_users": shared[row, best][some].astype(np.int64),
                "overlap": value[some],
            })
            overlap[row, best] = 0


def _closest_in_blocks(rivals: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Function from the users and the sellers of two blocks to each seller's closest rivals in the other block."""

    def closest(key: tuple, users: pa.Table, sellers: pa.Table) -> pa.Table:
        a, b = (block.as_py() for block in key)
        sellers = sellers.sort_by("place")
        block = sellers["block"].to_numpy()
        of_a, of_b = sellers.filter(pa.array(block == a)), sellers.filter(pa.array(block == b))
        found = [pa.table({"seller_id": pa.array([], pa.string()), "rival_id": pa.array([], pa.string()),
                           "shared_users": pa.array([], pa.int64()), "overlap": pa.array([], pa.float64())})]
        if users.num_rows:
            counts = _count_shared(users, (of_a.num_rows, of_b.num_rows))
            if a == b:
                np.fill_diagonal(counts, 0)
            else:
                found += _closest_of(counts.T, of_b, of_a, rivals)
            found += _closest_of(counts, of_a, of_b, rivals)
        return pa.concat_tables(found)

    return closest


def closest_rivals(events: DataFrame, rivals: int = 5, max_sellers: int = 4000) -> DataFrame:
    """Each seller's ``rivals`` closest rivals by shared audience.

    ``rank`` counts from 1; ``shared_users`` are the users of both sellers and
    ``overlap`` is their share of the users of either. Events without a user or
    a seller are ignored, repeated ones change nothing, and sellers without a
    shared user are no rivals. Sellers are compared in blocks of at most
    ``max_sellers``, which changes the cost but not the result.
    """
    spark = events.sparkSession
    seen = events.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()).select("seller_id", "user_id").distinct()
    seen = RoundStore(spark, "audiences").put(seen)
    sellers = RoundStore(spark, "audience-blocks").put(_in_blocks(seen, max_sellers))
    blocks = sellers.select(F.col("block").alias("other")).distinct()
    compared = sellers.crossJoin(F.broadcast(blocks)).select(  # a row per block
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "place", "seller_id", "audience"
    )
    found = _shared_users(seen, sellers).groupBy("a", "b").cogroup(compared.groupBy("a", "b")).applyInArrow(_closest_in_blocks(rivals), FOUND)
    order = Window.partitionBy("seller_id").orderBy(F.desc("overlap"), "rival_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rivals).select(
        "seller_id", "rank", "rival_id", "shared_users", "overlap"
    )
