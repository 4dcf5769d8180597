"""Importance resampling: draw the documents that read most like a target text collection.

Every run of up to ``longest`` consecutive words of a text is a feature, and a
feature falls into one of ``buckets`` by the CRC-32 of its bytes. Buckets that
the target texts use more than the corpus does carry a positive gain, the
others a negative one; a document weighs the sum of its features' gains. Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance. The noise follows from a seed
and the document's key, so a draw can be repeated.

Word frequencies have a short *head* and an endless *tail*. The checksums of
the head (frequent words, and the buckets of frequent pairs) are computed once
and broadcast, a fixed number of entries; a feature of the tail is hashed where
it occurs, continuing from the checksum of its first word. Both give the same
buckets, so the choice of the head changes the speed and never the result, and
the bucket totals are exact.

Words are runs of ASCII digits, ASCII letters and any non-ASCII characters;
A-Z are folded to a-z. Defined results: null and empty texts have no features
and weigh 0; repeated rows are drawn each; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.storage import stored
from agora.operators.ordered import global_place

# Byte -> byte: capitals to small letters, everything between words to a blank.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Distinct features that a task counts before it forgets the rare ones.
COUNTED_AT_ONCE = 400_000


def words_of(text: bytes | None) -> list[bytes]:
    """The folded words of a UTF-8 text."""
    return text.translate(_FOLD).split() if text else []


class WordStates(dict):
    """CRC-32 states of the head's words; a word of the tail is hashed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of the head's word pairs; a pair of the tail continues from its first word's state."""

    def __init__(self, pairs: list[tuple[bytes, bytes]], states: WordStates, buckets: int):
        super().__init__()
        self.states, self.buckets = states, buckets
        self.update((pair, self[pair]) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


def feature_buckets(words: list[bytes], states: WordStates, pairs: PairBuckets, longest: int) -> np.ndarray:
    """The bucket of every feature of a text, repeats included."""
    of_words = np.fromiter(map(states.__getitem__, words), np.int64, len(words))
    found = [of_words % pairs.buckets]
    if longest >= 2 and len(words) > 1:
        found.append(np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1))
    for n in range(3, min(longest, len(words)) + 1):
        rest = (b" " + b" ".join(words[at + 1 : at + n]) for at in range(len(words) - n + 1))
        found.append(np.array([crc32(r, state) % pairs.buckets for r, state in zip(rest, of_words.tolist())], np.int64))
    return np.concatenate(found)


def _texts(batch: pa.RecordBatch, column: int = 0) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def frequent_features(texts: DataFrame, longest: int, size: int) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The ``size`` most frequent words, and as many pairs where features have two words or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles: Counter = Counter()
        doubles: Counter = Counter()
        for batch in batches:
            for text in _texts(batch):
                words = words_of(text)
                singles.update(words)
                if longest >= 2:
                    doubles.update(zip(words, words[1:]))
                for counted in (singles, doubles):
                    if len(counted) > COUNTED_AT_ONCE:
                        kept = counted.most_common(size)
                        counted.clear()
                        counted.update(dict(kept))
        top = [((word,), n) for word, n in singles.most_common(size)] + doubles.most_common(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(feature) for feature, _ in top], pa.list_(pa.binary())), pa.array([n for _, n in top], pa.int64())],
            names=["feature", "n"],
        )

    counted = texts.mapInArrow(count, "feature array<binary>, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    head = [
        counted.where(F.size("feature") == length).orderBy(F.desc("n"), "feature").limit(size).select("feature").collect()
        for length in range(1, min(longest, 2) + 1)
    ]
    words = [bytes(row.feature[0]) for row in head[0]]
    return words, [(bytes(row.feature[0]), bytes(row.feature[1])) for row in head[1]] if len(head) > 1 else []


def bucket_totals(texts: DataFrame, buckets: int, of_words: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """Number of features in each bucket over all texts; ``buckets`` numbers reach the driver."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                totals += np.bincount(of_words(words_of(text)), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used], pa.int64())], names=["bucket", "n"])

    rows = texts.mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for row in rows:
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus share of each bucket, one feature added everywhere."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(map(float, corpus), map(float, target))],
        np.int64,
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that follows from ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
    min_words: int = 20,
    head: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like the target texts.

    Returns every document's ``key``, ``n_features``, ``weight``, ``score``
    (weight plus noise) and ``rank`` (1 for the highest score, ties to the
    smaller key; null if not drawn).
    """
    spark = documents.sparkSession
    corpus_texts, target_texts = documents.select(text), target.select(target_text)
    words, pairs = frequent_features(corpus_texts, longest, head)
    states = WordStates((word, crc32(word)) for word in words)
    shared_head = spark.sparkContext.broadcast((states, pairs))
    local: dict[str, PairBuckets] = {}

    def of_words(found: list[bytes]) -> np.ndarray:
        known, frequent = shared_head.value
        if "pairs" not in local:
            local["pairs"] = PairBuckets(frequent, known, buckets)
        return feature_buckets(found, known, local["pairs"], longest)

    gains = bucket_gains(bucket_totals(corpus_texts, buckets, of_words), bucket_totals(target_texts, buckets, of_words))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in _texts(batch, 1):
                found = words_of(value)
                features = of_words(found)
                rows.append((len(found), len(features), int(gains[features].sum())))
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "_words", "n_features", "weight"])

    kind = documents.schema[key].dataType.simpleString()
    weighed = documents.select(key, text).mapInArrow(weigh, f"`{key}` {kind}, _words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)), "weighed-documents")
    eligible = scored.where(F.col("_words") >= min_words)
    drawn = percent * eligible.count() // 100
    placed = global_place(eligible, [F.desc("score"), F.asc(key)], "_place", group=[])
    ranked = placed.withColumn("rank", F.when(F.col("_place") <= drawn, F.col("_place")).cast("long"))
    rest = scored.where(F.col("_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [key, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
