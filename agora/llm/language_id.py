"""Language identification by prediction by partial matching.

Bytes are first folded into 80 symbols: one for each letter a-z in either
case, 53 that the bytes outside ASCII share by a fixed rule, and one for all
other bytes. "Byte" below means such a symbol, and code lengths are exact for
symbols, not for the bytes themselves.

One model per language counts which byte follows which context of up to two
bytes. Predicting a byte starts at the longest context; a byte not seen there
costs an escape and is predicted from the next shorter context, down to a
uniform guess. With the counts frozen, the code length of a byte depends on
the byte and the two before it alone, so every model is unfolded into one
exact table of code lengths and a text is scored by summing table rows over
all of its bytes. The language with the shortest code wins.

Training counts are summed by Spark; the driver receives only the counts of
byte triples, whose number the alphabet bounds. Defined results: a text that
is null or has no letter is ``und`` with score 0; repeated rows each give a
row; without training texts every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
# Texts are scored in runs of this many bytes, which bounds memory.
RUN = 1 << 16
SYMBOLS = 80


def folding_table() -> np.ndarray:
    """Byte -> symbol: 0 for anything but letters, 1-26 for a-z, then the bytes of other scripts."""
    table = np.zeros(256, np.int64)
    for number in range(26):
        table[[ord("a") + number, ord("A") + number]] = number + 1
    table[0x80:0xC0] = 27 + np.arange(64) % 32  # continuation bytes; upper and lower case often differ by 32
    table[0xC0:] = 59 + np.arange(64) % 21
    return table


FOLD = folding_table()


def triples(text: str) -> Iterator[np.ndarray]:
    """Numbers of all (two bytes before, byte) triples of a text, run by run."""
    folded = np.concatenate(([0, 0], FOLD[np.frombuffer(text.encode(), np.uint8)]))
    for at in range(0, len(folded) - 2, RUN):
        part = folded[at : at + RUN + 2]
        yield (part[:-2] * SYMBOLS + part[1:-1]) * SYMBOLS + part[2:]


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Exact code length in bits of every triple, by escape method C over orders 2, 1 and 0."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)

    def predict(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """A context's own prediction where it knows the byte, else an escape and the shorter one."""
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / whole, 1.0)
        # Bytes the context knows are excluded from the shorter one's prediction.
        left = np.maximum(np.where(seen > 0, 0.0, shorter).sum(-1, keepdims=True), 1e-12)
        return np.where(seen > 0, seen / whole, escape * np.where(total > 0, shorter / left, shorter))

    uniform = np.full(SYMBOLS, 1 / SYMBOLS)
    order_0 = predict(counts.sum((0, 1)), uniform)
    order_1 = predict(counts.sum(0), order_0)
    order_2 = predict(counts, order_1)
    return -np.log2(np.maximum(order_2, 1e-12)).reshape(-1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModels:
    """Languages and their code lengths, one row per triple."""

    languages: list[str]
    bits: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language with the shortest code for the whole text, and its share of belief."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        total, size = np.zeros(len(self.languages)), 0
        for run in triples(text):
            total += self.bits[run].sum(0, dtype=np.float64)
            size += len(run)
        # Belief from the mean excess per byte, on a scale that short texts cannot saturate.
        belief = np.exp2(-(total - total.min()) / size * min(size, 50))
        best = int(total.argmin())
        return self.languages[best], float(belief[best] / belief.sum())


def learn(documents: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id", per_language: int = 2000) -> LanguageModels:
    """Train on a sample of about ``per_language`` whole texts of every language."""
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}  # one row per language
    if not sizes:
        return LanguageModels([], np.zeros((0, 0), np.float32))
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, int(2**31 * min(1.0, per_language / sizes[name])))])
    sample = known.where(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(2**31)) < shares[F.col(language)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: i for i, name in enumerate(languages)}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = sums.setdefault(number[name], np.zeros(SYMBOLS**3, np.int64))
                for run in triples(value.as_py()):
                    np.add.at(own, run, 1)
        for i, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), i)), pa.array(seen), pa.array(own[seen])], names=["model", "triple", "n"]
            )

    counted = sample.select(language, text).mapInArrow(count, "model long, triple long, n long")
    rows = counted.groupBy("model", "triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), SYMBOLS**3), np.int64)
    counts[rows["model"], rows["triple"]] = rows["n"]
    return LanguageModels(languages, np.stack([code_lengths(own) for own in counts], axis=1))


def identify_languages(documents: DataFrame, models: LanguageModels, *keep: str, text: str = "text") -> DataFrame:
    """The columns ``keep``, and ``lang_pred`` and ``score`` of every text."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.identify(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    kinds = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in keep)
    return documents.select(text, *keep).mapInArrow(run, kinds + "lang_pred string, score double")
