"""Phrase collocations and their index against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from agora.llm.phrases import PhraseIndex, collocations

PIECE, WORD = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, longest, min_count, covered, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in PIECE.split((text or "").translate(CAPITALS)):
            words = WORD.findall(piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[part] = max(around[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * around[p] < covered * a:
                score, _, left, right = min(
                    (2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for place, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.append((lang, place + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4, 5])
@pytest.mark.parametrize("shard_words", [50, 1_000_000])
def test_collocations_equal_plain_counts(spark, longest, shard_words):
    rng = random.Random(4)
    parts = ["New York City", "new york", "red tape", "a a a a a", "state of the art", "the", "of", "Été", "x\x00y", "\t", ".", ";\r\n", "😀"]
    text = lambda: " ".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text()) for _ in range(150)] + [("en", None), ("fr", ""), ("es", " . ")]
    rows += rows[:20]
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = collocations(documents, longest=longest, min_count=6, top=15, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == _expected(rows, longest, 6, 80, 15)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_extensions_on_both_sides_match_the_text():
    rng = np.random.default_rng(2)
    numbers = np.append(rng.integers(0, 5, 3000), 0).astype(np.int32)
    index, text = PhraseIndex(numbers, 6), numbers.tolist()
    found = index.single_words()
    for length, right in enumerate([True, False, False, True, True], start=2):
        found = index.extend(found, right)
        windows = (tuple(text[at : at + length]) for at in range(len(text) - length + 1))
        expected = Counter(w for w in windows if 0 not in w)
        assert dict(zip(zip(*[w.tolist() for w in found.words]), found.counts.tolist())) == expected
