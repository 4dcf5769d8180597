"""Phrase collocations: word sequences whose parts rarely go separate ways.

The texts of each language are cut into *shards* of a million words. A
shard holds its words as numbers, and its phrases are read from an FM-index
over these: one Burrows-Wheeler order of the places by the words that follow,
and one by the words that come before. A phrase is an interval in both. Its
extensions by one word on the left, or on the right, and how often each occurs,
stand in the interval itself, so phrases are enumerated with their counts and
never searched for. Orders are sorted only as deep as the longest phrase.

Counts are summed over all shards. A phrase can only be frequent where all its
parts are, so phrases are counted length by length, and each step skips those
with a part that the step before found to be rare. What is frequent is
told to the shards as a bitmap of fixed size. A hash collision there costs a
little counting and never changes a result, since every sum is compared with
the limit itself.

Texts are split into pieces at punctuation and line ends, and pieces into words
at blanks; A-Z are folded to a-z. Phrases never reach over the end of a piece.
Defined results: a null language is ``und``; null and empty texts have no words;
repeated rows all count; an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agora.llm.storage import stored

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"

# Byte -> byte: capitals to small letters, tabs to blanks, ends of pieces to a full stop.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else 46 if chr(byte) in PIECE_ENDS else 32 if byte == 9 else byte for byte in range(256)
)

# Words of a shard, and bits of a filter (8 MB).
SHARD_WORDS = 1_000_000
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15


class Vocabulary(dict):
    """Numbers words in order of appearance; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: bytes) -> np.ndarray:
        """The words of a UTF-8 text as numbers, with an end of piece at its end."""
        words = text.translate(_FOLD).replace(b".", b" . ").split()
        words.append(b".")
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def shards_of(documents: DataFrame, lang: str, text: str, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents as rows of ``lang``, distinct ``words``, their ``counts``, and the text as word ``numbers``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, tuple[Vocabulary, list[np.ndarray]]] = {}
        held = 0

        def close() -> Iterator[pa.RecordBatch]:
            for language, (vocabulary, texts) in open_shards.items():
                numbers = np.concatenate(texts)
                counts = np.bincount(numbers, minlength=len(vocabulary))[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]), pa.array([list(vocabulary)[1:]], pa.list_(pa.string())),
                     pa.array([counts], pa.list_(pa.int64())), pa.array([numbers.astype("<i4").tobytes()], pa.binary())],
                    names=["lang", "words", "counts", "numbers"],
                )
            open_shards.clear()

        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if value.is_valid:
                    vocabulary, texts = open_shards.setdefault(language, (Vocabulary(), []))
                    texts.append(vocabulary.numbers(value.as_py()))
                    held += len(texts[-1])
                if held > shard_words:
                    yield from close()
                    held = 0
        yield from close()

    chosen = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), text)
    return chosen.mapInArrow(build, "lang string, words array<string>, counts array<long>, numbers binary")


class _Order:
    """Places of a word sequence sorted by the ``depth`` words from there on.

    ``before`` is the word before each sorted place (the Burrows-Wheeler
    transform) and ``jump`` the rank of the place one word earlier.
    """

    def __init__(self, numbers: np.ndarray, depth: int):
        rank, kinds, covered = numbers.astype(np.int64), int(numbers.max()) + 1, 1
        while True:
            key = rank * kinds + np.roll(rank, -covered)
            order = np.argsort(key, kind="stable")
            covered *= 2
            if covered >= depth:
                break
            in_order = key[order]
            rank = np.empty_like(key)
            rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
            kinds = int(rank[order[-1]]) + 1
        place_rank = np.empty(len(order), np.int32)
        place_rank[order] = np.arange(len(order), dtype=np.int32)
        self.before = numbers[order - 1]
        self.jump = place_rank[order - 1]


class Phrases:
    """Phrases of one length: their words, their intervals in both orders, and their counts."""

    def __init__(self, words: list[np.ndarray], starts: tuple[np.ndarray, np.ndarray], counts: np.ndarray):
        self.words, self.starts, self.counts = words, starts, counts

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases([w[chosen] for w in self.words], (self.starts[0][chosen], self.starts[1][chosen]), self.counts[chosen])


class PhraseIndex:
    """Bidirectional FM-index over word numbers, for phrases of up to ``depth`` words."""

    def __init__(self, numbers: np.ndarray, depth: int):
        self.numbers = numbers
        self.orders = (_Order(numbers, depth), _Order(numbers[::-1], depth))

    def single_words(self) -> Phrases:
        """Every distinct word."""
        counts = np.bincount(self.numbers)
        starts = np.cumsum(counts) - counts
        return Phrases([np.arange(len(counts), dtype=np.int32)], (starts, starts), counts).where((counts > 0) & (np.arange(len(counts)) > 0))

    def extend(self, phrases: Phrases, right: bool) -> Phrases:
        """All extensions by one word to the left or to the right that occur.

        The words beside a phrase stand in its interval of the order on that
        side. Where such a word's extensions begin there follows from the jumps
        of its places; in the other order they lie within the phrase's own
        interval, sorted by that word.
        """
        near = self.orders[right]
        owner = np.repeat(np.arange(len(phrases.counts)), phrases.counts)
        first_row = np.cumsum(phrases.counts) - phrases.counts
        rows = np.arange(len(owner)) + (phrases.starts[right] - first_row)[owner]
        beside = near.before[rows]
        by_word = np.argsort(owner * (int(self.numbers.max()) + 1) + beside, kind="stable")
        owner, beside = owner[by_word], beside[by_word]
        groups = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (beside[1:] != beside[:-1])])) if len(owner) else owner
        counts = np.diff(np.append(groups, len(owner)))
        owner, beside = owner[groups], beside[groups]
        near_starts = np.minimum.reduceat(near.jump[rows[by_word]], groups) if len(groups) else groups
        far_starts = phrases.starts[not right][owner] + groups - first_row[owner]
        words = [w[owner] for w in phrases.words]
        found = Phrases(
            [*words, beside] if right else [beside, *words],
            (far_starts, near_starts) if right else (near_starts, far_starts),
            counts,
        )
        return found.where(beside > 0)


def _place(*words: Column) -> Column:
    """Bit of a phrase in a filter."""
    hashed = F.xxhash64(words[0])
    for at, word in enumerate(words[1:], start=1):
        hashed = hashed.bitwiseXOR(F.shiftleft(F.xxhash64(word), at))
    return hashed.bitwiseAND(FILTER_BITS - 1)


class Filter:
    """Bitmap of the frequent phrases of one length: what it denies is rare."""

    def __init__(self, frequent: DataFrame, length: int):
        words = F.split("phrase", " ")
        place = frequent.select(_place(*[words[at] for at in range(length)]).alias("at"))
        maps = place.groupBy(F.shiftright("at", 15).alias("map")).agg(
            F.bitmap_construct_agg(F.col("at").bitwiseAND(BITMAP_BITS - 1)).alias("bits")
        )
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        width = BITMAP_BITS // 8
        for row in maps.collect():  # at most FILTER_BITS in all
            self.bits[row.map * width : (row.map + 1) * width] = np.frombuffer(row.bits, np.uint8)

    def allows(self, *hashes: np.ndarray) -> np.ndarray:
        place = hashes[0]
        for at, other in enumerate(hashes[1:], start=1):
            place = place ^ (other << np.uint64(at))
        place = place & np.uint64(FILTER_BITS - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _grown(index: PhraseIndex, hashes: np.ndarray, filters: list[Filter], length: int) -> Phrases:
    """Phrases of ``length`` words whose parts all may be frequent; ``filters`` know the shorter lengths.

    A phrase grows from a pair in its middle, first to the right and then in
    turns, so that each is reached in one way only.
    """
    found = index.single_words()
    for size in range(2, length + 1):
        right = size % 2 == 0
        found = index.extend(found, right)
        # On the way the whole phrase must be frequent; at the end, the part that holds the new word.
        known = min(size, length - 1)
        first = size - known if right else 0
        found = found.where(filters[known - 1].allows(*[hashes[w] for w in found.words[first : first + known]]))
    return found


@contextmanager
def _one_shard_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Jobs run within hand their rows to Python singly: a shard is large, and a task may read many."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def phrase_counts(shards: DataFrame, filters: list[Filter], min_count: int) -> DataFrame:
    """Frequent phrases one word longer than the last filter's, with their counts; written and read back."""
    length = len(filters) + 1
    shared = shards.sparkSession.sparkContext.broadcast(filters)

    def enumerate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                vocabulary = pa.concat_arrays([pa.array(["."]), batch.column(1)[row].values.cast(pa.string())])
                hashes = np.array([xxh64_intdigest(word, 42) for word in vocabulary.cast(pa.binary()).to_pylist()], np.uint64)
                numbers = np.frombuffer(batch.column(2)[row].as_buffer(), "<i4")
                numbers = np.where(known[0].allows(hashes)[numbers], numbers, 0)
                ends = numbers == 0
                numbers = numbers[~(ends & np.roll(ends, 1))]
                if not numbers.any():
                    continue
                found = _grown(PhraseIndex(np.append(numbers, 0).astype(np.int32), length), hashes, known, length)
                for start in range(0, len(found.counts), 200_000):
                    part = slice(start, start + 200_000)
                    texts = pc.binary_join_element_wise(*[vocabulary.take(pa.array(w[part])) for w in found.words], " ")
                    language = pa.repeat(batch.column(0)[row], len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [language, texts, pa.array(found.counts[part], pa.int64())], names=["lang", "phrase", "n"]
                    )

    counted = shards.select("lang", "words", "numbers").mapInArrow(enumerate_shard, "lang string, phrase string, n long")
    with _one_shard_at_a_time(shards.sparkSession):
        return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrase-counts")


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the cut at which its parts hold together least.

    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and
    ``r`` times scores ``2a / (l + r)`` in millionths, rounded down. Ties go to
    the shorter first part. Products are decimals, which do not overflow.
    """
    size = F.size("words")
    part = lambda side, start, length: F.struct(F.lit(side).alias("side"), _joined(F.col("words"), start, length).alias("part"))
    cut = F.col("cut")
    parts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", F.inline(F.array(part(0, 1, cut), part(1, cut + 1, size - cut)))
    )
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    count_of = lambda side: F.max(F.when(F.col("side") == side, F.col("part_n")))
    cuts = parts.join(known, on=["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(count_of(0).alias("l"), count_of(1).alias("r"))
    scored = cuts.withColumn("score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)"))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select(
        "lang", "phrase", "a", "at.l", "at.r", "at.score"
    )


def swallowed(candidates: DataFrame, percent: int) -> DataFrame:
    """Phrases that occur inside a longer candidate in at least ``percent`` % of all cases.

    It is enough to look one word further: a phrase between the two is a
    candidate itself and occurs at least as often as the longer one.
    """
    size = F.size("words")
    inner = candidates.where(size > 2).select(
        "lang", F.col("n").alias("longer"), F.explode(F.array(_joined(F.col("words"), 1, size - 1), _joined(F.col("words"), 2, size - 1))).alias("phrase")
    )
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    return candidates.join(most, on=["lang", "phrase"]).where(100 * wide("longer") >= percent * wide("n")).select("lang", "phrase")


def collocations(
    documents: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    lang: str = "lang",
    text: str = "text",
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language that hold together best.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts at the weakest cut), ``n`` (all words of the
    language) and ``score``. Phrases rarer than ``min_count`` and phrases that
    mostly occur inside a longer one are left out.
    """
    shards = stored(shards_of(documents, lang, text, shard_words), "word-shards")
    counted = shards.select("lang", F.explode(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("n"))).alias("w"))
    words = stored(counted.groupBy("lang", "w.phrase").agg(F.sum("w.n").alias("n")), "word-counts")
    frequent = words.where(F.col("n") >= min_count)
    counts, filters = [frequent], []
    for length in range(1, longest):
        filters.append(Filter(counts[-1], length))
        counts.append(phrase_counts(shards, filters, min_count))
    union = lambda tables: reduce(DataFrame.unionByName, tables)
    candidates = union(counts[1:]).withColumn("words", F.split("phrase", " "))
    kept = weakest_cuts(candidates, union(counts)).join(swallowed(candidates, covered_percent), on=["lang", "phrase"], how="left_anti")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, on="lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
