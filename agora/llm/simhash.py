"""SimHash near-duplicate groups through a segment-popcount grid.

Every text gets a 64-bit fingerprint from its word shingles. Documents link
when their fingerprints differ in at most ``max_bits`` bits; a group is
everything that links reach.

Finding the links: a fingerprint is embedded as the bit counts of its 32
two-bit segments. Counts written in unary (one more bit per count) make the
Manhattan distance of two embeddings a bit count, and that distance never
exceeds the Hamming distance. The 32 counts form a grid in five blocks: two
embeddings within two steps agree in at least three blocks, so each
fingerprint enters one grid cell per choice of three blocks, and only cell
mates are compared, first by Manhattan distance, then exactly.

Cells that hold many different fingerprints are not paired up. Two
fingerprints within two bits of each other always have a common neighbour
within one bit of both, so their members meet at those neighbours instead:
a number of rows that grows with the members, not with their square.

Defined results: texts without words (null, empty, blank) have fingerprint
zero and link like any other; equal texts share a fingerprint and are handled
once; an empty table gives no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agora.llm.storage import stored
from agora.operators.components import component_labels

SEED = 42
LOW_BITS = 0x5555555555555555
# Shingles whose hashes are counted at once; bounds the memory of a very long text.
CHUNK = 1 << 15


def fingerprint(text: str | None, words: int = 3) -> int:
    """Majority bit per position over the hashes of all word shingles, repeats included."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z fold, only ASCII blanks split
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(itertools.accumulate(map(len, tokens), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[words - 1 :] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        spans = zip(starts[at : at + CHUNK], last[at : at + CHUNK], strict=False)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=[key, "bits"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(hashed, f"`{key}` {kind}, bits long")


def embed(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary (00, 01 or 11)."""
    shifted = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cell_masks(max_bits: int, agreeing: int = 3) -> list[int]:
    """Masks that keep ``agreeing`` of ``max_bits + agreeing`` blocks of segments."""
    blocks = max_bits + agreeing
    edges = [2 * (32 * i // blocks) for i in range(blocks + 1)]
    block = [sum(1 << bit for bit in range(a, b)) for a, b in itertools.pairwise(edges)]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(block, agreeing)]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2, crowded: int = 64) -> DataFrame:
    """Pairs of different fingerprints that connect all those within ``max_bits`` bits.

    ``distinct`` holds each fingerprint once, in ``bits``. Every returned pair
    is a true link, and every true link is either returned or bridged by
    returned ones.
    """
    cells = distinct.select("bits", embed(F.col("bits")).alias("embedding")).select(
        "bits",
        "embedding",
        F.posexplode(F.array(*[F.col("embedding").bitwiseAND(F.lit(m)) for m in _cell_masks(max_bits)])).alias("grid", "cell"),
    )
    sizes = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    shared = stored(cells.join(sizes, on=["grid", "cell"]), "grid-cells")
    few = shared.where(F.col("members") <= crowded)
    near = (
        few.alias("a")
        .join(few.alias("b"), on=["grid", "cell"])
        .where(F.col("a.bits") < F.col("b.bits"))
        .where(F.bit_count(F.col("a.embedding").bitwiseXOR(F.col("b.embedding"))) <= max_bits)
        .where(F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
        .select(F.col("a.bits").alias("src"), F.col("b.bits").alias("dst"))
    )
    return near.unionByName(_links_by_neighbours(shared.where(F.col("members") > crowded).select("bits").distinct(), max_bits))


def _links_by_neighbours(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links within two bits, found at the fingerprints one bit away from both ends."""
    if max_bits != 2:
        raise ValueError("crowded grid cells are resolved for a distance of two bits")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    meeting = crowd.select("bits", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("at"))
    # At most 65 fingerprints are one bit away from a place, so a meeting stays small.
    met = meeting.groupBy("at").agg(F.min("bits").alias("src"), F.collect_list("bits").alias("all"))
    return met.where(F.size("all") > 1).select("src", F.explode("all").alias("dst")).where("src != dst").distinct()


def near_duplicate_groups(
    documents: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest key of the group."""
    marked = stored(fingerprints(documents, words, key, text), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min(key).alias("first")), "distinct-fingerprints")
    labels = component_labels(linked_fingerprints(distinct.select("bits"), max_bits)).withColumnRenamed("id", "bits")
    grouped = distinct.join(labels, on="bits", how="left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    group_of = grouped.join(smallest, on="component").select("bits", "component_id")
    return marked.join(group_of, on="bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
