"""Document quality by Bradley-Terry ranking.

Labelled documents form preference pairs: a good one beats a bad one. The
chance that one document beats another is the logistic function of the
difference of their scores, and a score is linear in the text's features, so
learning is logistic regression on feature differences. The decision
threshold is the score quantile that leaves as many labelled documents below
it as are labelled bad; scores are shifted so that this threshold always
stands at the same published score.

Features are computed from whole texts: shares of character classes, how
varied the words are, how regular the lines are, and how well the text
compresses. Nothing but the text is read.

Every labelled document meets every one of the other kind. The sum over all
pairs needs no pairs of rows: documents with nearly the same score win and lose
alike, so per narrow range of scores their number, sum and products are enough.
Spark adds these up from stored features, a few passes in all; its driver sees
only the totals. The threshold is read off all labelled scores in the same way.
Defined results: null and
empty texts have the features of an empty text and are scored like any other;
without labels of both kinds every document gets the neutral model's score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.storage import stored

# Byte classes whose shares describe a text.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#*$%&@^~=+\\/",
    "table": b"|<>[]{}",
    "other": b"\"'()-_`",
}
_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES.values()):
    _CLASS_OF[list(_members)] = _number
N_FEATURES = len(CLASSES) + 1 + 8
# Ranges of scores that are told apart when pairs are summed up, and their width.
RANGES, RANGE_WIDTH = 128, 0.2


def features(text: str | None) -> np.ndarray:
    """Feature vector of a whole text."""
    raw = (text or "").encode()
    words = raw.split()
    size, count = max(len(raw), 1), max(len(words), 1)
    shares = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=len(CLASSES) + 1) / size
    distinct = len(set(words))
    lines = [line for line in raw.split(b"\n") if line]
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.array([
        *np.sqrt(shares),
        math.log1p(len(words)),
        distinct / count,
        distinct / math.sqrt(count),
        len(raw) / count / 10,
        repeats / count,
        len(set(lines)) / max(len(lines), 1),
        math.log1p(count / max(len(lines), 1)),
        min(len(zlib.compress(raw, 1)) / size, 1.0),
    ])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: standardisation, weights, and the raw score at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    published: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return expanded((x - self.mean) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ``published`` is the score at the threshold."""
        shift = math.log(self.published / (1 - self.published))
        return _logistic(self.raw(x) - self.threshold + shift)


def expanded(z: np.ndarray) -> np.ndarray:
    """Standardised features with their squares, so that both extremes can count as bad."""
    z = np.clip(z, -6, 6)
    return np.hstack([z, z * z / 6])


def _total(rows: DataFrame, summary: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``summary(features, good)`` over all rows, or None without rows."""

    def added(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(
            summary(batch.column(0).flatten().to_numpy().reshape(-1, N_FEATURES), batch.column(1).to_numpy(zero_copy_only=False).astype(bool))
            for batch in batches if batch.num_rows
        )

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(np.frombuffer(part.as_py()) for batch in batches for part in batch.column(0))

    parts = rows.coalesce(64).mapInArrow(of_rows, "total binary")
    found = parts.repartition(1).mapInArrow(of_parts, "total binary").first()
    return None if found is None else np.frombuffer(found[0])


def _by_range(z: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per label and range of scores, the sums of products of the features and a constant 1."""
    place = np.clip(np.floor(z @ weights / RANGE_WIDTH) + RANGES // 2, 0, RANGES - 1).astype(int) + RANGES * good
    with_one = np.hstack([z, np.ones((len(z), 1))])
    sums = np.zeros((2 * RANGES, with_one.shape[1], with_one.shape[1]))
    for at in np.unique(place):
        members = with_one[place == at]
        sums[at] = members.T @ members
    return sums.ravel()


def _newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Step on the mean logistic loss of all good/bad pairs, from the sums of :func:`_by_range`."""
    width = len(weights)
    bad, good = sums.reshape(2, RANGES, width + 1, width + 1)
    bad, good = bad[bad[:, -1, -1] > 0], good[good[:, -1, -1] > 0]
    n_bad, n_good = bad[:, -1, -1], good[:, -1, -1]
    x_bad, x_good = bad[:, -1, :-1], good[:, -1, :-1]  # sums, not means
    pairs = n_bad.sum() * n_good.sum()
    wins = _logistic((x_good @ weights / n_good)[:, None] - (x_bad @ weights / n_bad)[None, :])
    lost, unsure = 1 - wins, wins * (1 - wins)
    gradient = ((lost.T @ n_good) @ x_bad - (lost @ n_bad) @ x_good) / pairs + penalty * weights
    cross = x_good.T @ unsure @ x_bad
    squares = np.tensordot(unsure @ n_bad, good[:, :-1, :-1], 1) + np.tensordot(unsure.T @ n_good, bad[:, :-1, :-1], 1)
    return np.linalg.solve((squares - cross - cross.T) / pairs + penalty * np.eye(width), gradient)


def _ordered_scores(rows: DataFrame, raw: Callable[[np.ndarray], np.ndarray], places: list[int], bound: float) -> list[float]:
    """The raw scores at the given places, from 0, of all scores in ascending order; all lie within ``bound``."""
    low, high = np.full(len(places), -bound), np.full(len(places), bound)
    for _ in range(5):  # each pass narrows the search a thousandfold
        edges = np.linspace(low, high, 1001)
        below = _total(rows, lambda x, good: np.searchsorted(np.sort(raw(x)), edges.T).astype(float).ravel())
        at = [np.searchsorted(counts, place, side="right") for counts, place in zip(below.reshape(len(places), -1), places)]
        at = np.clip(at, 1, 1000)
        low, high = edges[at - 1, range(len(places))], edges[at, range(len(places))]
    return [float(score) for score in (low + high) / 2]


def fit_ranking(rows: DataFrame, published: float = 0.7, penalty: float = 1e-3) -> Ranking:
    """Fit on all rows of ``features`` and the label ``good``, over all good/bad pairs."""
    width = 2 * N_FEATURES
    totals = _total(rows, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    if totals is None or totals[1] in (0, totals[0]):
        return Ranking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(width), 0.0, published)
    count, good_count = totals[:2]
    mean, squares = totals[2:].reshape(2, -1) / count
    scale = np.sqrt(np.maximum(squares - mean * mean, 0)) + 1e-6
    weights = np.zeros(width)
    for _ in range(30):
        sums = _total(rows, lambda x, good, w=weights: _by_range(expanded((x - mean) / scale), good, w))
        step = _newton_step(sums, weights, penalty)
        weights = weights - step
        if np.abs(step).max() < 0.01 * (1 + np.abs(weights).max()):
            break
    fitted = Ranking(mean, scale, weights, 0.0, published)
    place = (count - 1) * (1 - good_count / count)
    first = int(place)
    low, high = _ordered_scores(rows, fitted.raw, [first, min(first + 1, int(count) - 1)], 6 * np.abs(weights).sum() + 1)
    return Ranking(mean, scale, weights, low + (high - low) * (place - first), published)


def featurised(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """``others`` and the feature vector of each text, as ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.array([features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], vectors], names=[*others, "features"])

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.select(text, *others).mapInArrow(run, kinds + "features array<double>")


def learn(documents: DataFrame, labels: DataFrame, good: str, key: str = "doc_id", text: str = "text") -> Ranking:
    """Fit on all documents that ``labels`` (``key`` and a boolean column ``good``) marks.

    Labels meet the features, not the texts, so no text is moved.
    """
    marked = labels.where(F.col(good).isNotNull()).select(key, F.col(good).alias("good"))
    rows = featurised(documents, text, key).join(marked, on=key).select("features", "good")
    return fit_ranking(stored(rows, "quality-features"))


def scorer(ranking: Ranking):
    """A column function that scores texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array([features(t) for t in texts])))

    def column(text: Column | str) -> Column:
        return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))

    return column
