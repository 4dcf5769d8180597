"""Importance resampling against the formulas written out in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from agora.llm.target_sampling import draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text, longest, buckets):
    words = WORD.findall((text or "").translate(CAPITALS))
    runs = [" ".join(words[at : at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def _expected(rows, target, longest, buckets, seed, percent, min_words):
    found = [_features(text, longest, buckets) for _, text, *_ in rows]
    corpus = Counter(b for _, features in found for b in features)
    wanted = Counter(b for text in target for b in _features(text, longest, buckets)[1])
    s_all, t_all = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    out = []
    for (key, *_), (n_words, features) in zip(rows, found):
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([key, len(features), weight, weight + noise, None, n_words])
    eligible = sorted((row for row in out if row[5] >= min_words), key=lambda row: (-row[3], row[0]))
    for place, row in enumerate(eligible[: percent * len(eligible) // 100]):
        row[4] = place + 1
    return sorted((tuple(row[:5]) for row in out), key=repr)


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("head", [3, 10_000])
def test_draw_equals_the_formulas_whatever_the_head(spark, longest, head):
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(60)] + ["Été", "ÉTÉ", "KKelvin", "don't", "a-b"]
    text = lambda low, high: " ".join(rng.choice(vocabulary[low:high]) for _ in range(rng.randint(5, 60)))
    texts = [text(0, 65) for _ in range(80)] + [None, "", " \n", "one", "x" * 60_000, "again and " * 20_000]
    rows = [(n, t, 1.5, 2) for n, t in enumerate(texts)] + [(3, texts[3], 1.5, 2)] * 2  # repeated rows
    documents = spark.createDataFrame(rows, "doc_id long, text string, weight double, rank int").repartition(5)
    target = [text(0, 20) for _ in range(10)] + [None]
    drawn = draw_like_target(
        documents, spark.createDataFrame([(t,) for t in target], "text string"),
        percent=25, longest=longest, buckets=101, seed=7, min_words=20, head=head,
    )
    assert sorted(map(tuple, drawn.collect()), key=repr) == _expected(rows, target, longest, 101, 7, 25, 20)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(nothing, nothing).count() == 0
    alone = draw_like_target(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), nothing).first()
    assert (alone.n_features, alone["rank"]) == (3, None)
