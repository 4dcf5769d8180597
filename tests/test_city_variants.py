"""Canonical city spellings against a Python Unicode brute force."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

from agora.operators.quality import city_variants
from agora.sources.tables import read_interactions


def canonical(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text.lower())
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    plain = plain.replace("œ", "oe").replace("æ", "ae")
    folded = " ".join(plain.split())
    return folded or None


def test_city_variants_match_brute_force(spark, data_root):
    events = read_interactions(spark, os.path.join(data_root, "odd"))
    rows = events.select("user_city", "user_id").collect()
    spellings, counts, users = defaultdict(set), defaultdict(int), defaultdict(set)
    for city, user in rows:
        key = canonical(city)
        counts[key] += 1
        if city is not None:
            spellings[key].add(city)
        if user is not None:
            users[key].add(user)
    expected = {k: (len(spellings[k]), counts[k], len(users[k])) for k in counts}
    got = {r.city: (r.spellings, r.events, r.users) for r in city_variants(events).collect()}
    assert got == expected
    assert got["saint-etienne"][0] >= 2
