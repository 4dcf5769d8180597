"""Licence detection with a positional index of rare words.

The licence texts to find (*templates*) are short and fixed. Their words are
weighted by how few templates use them, and the rarest ones form a positional
index: word -> (template, position). A document is scanned once for indexed
words; each hit votes for a template at the place where the template would
have to start. Votes that agree on template and start are hits in the same
relative positions. A template that gathers enough of them is reported only
if its mandatory key phrase stands at its own place there.

Beside the templates, plain *phrases* are looked up: places where the words
of a phrase stand consecutively.

Everything is built from Spark's own functions within each row. Nothing is
shuffled, so hot sources or common words have no effect on the plan.

Words are runs of ASCII digits, ASCII letters and any non-ASCII characters;
A-Z are folded to a-z and other letters are left alone. Defined results: null
and empty texts have no words, no labels and score 0; repeated rows each give
a row.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words, for the engine's regular expressions.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# phrase -> label
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Template:
    """One licence notice: its label, its wording and the phrase that must be present."""

    label: str
    words: str
    key_phrase: str


# Names by which short notices ("Licensed under the ...") call a licence. One without a version has a label of its own.
NAMES = (
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "apache license v2 0"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "apache 2 0 license"),
    ("apache", "apache license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("gpl", "gnu general public license"),
    ("gpl", "gnu gpl"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu lgpl"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license 2 0"),
    ("mpl", "mozilla public license"),
    ("isc", "isc license"),
    ("unlicense", "unlicense"),
    ("cc-by-sa", "cc by sa"),
)

# Opening or most characteristic sentence of common licences, and their short notices.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
    Template("cc-by", "this work is licensed under a creative commons attribution", "creative commons attribution"),
    *(Template(label, f"licensed under the {name}", name) for label, name in NAMES),
)


def rare_word_index(templates: tuple[Template, ...], rare_per_template: int) -> list[tuple[str, int, int, float]]:
    """(word, template, position, weight) of the rarest words of each template."""
    texts = [t.words.split() for t in templates]
    used_in = Counter(word for text in texts for word in set(text))
    idf = {word: math.log((1 + len(texts)) / n) for word, n in used_in.items()}
    index = []
    for number, text in enumerate(texts):
        ranked = sorted(range(len(text)), key=lambda at: (-idf[text[at]], -len(text[at]), at))
        index += [(text[at], number, at, idf[text[at]]) for at in ranked[:rare_per_template]]
    return index


def anchors(index: list[tuple[str, int, int, float]], agreement: float) -> list[tuple[str, int, int, float]]:
    """The rarest entries of each template, just enough that every match at ``agreement`` holds one."""
    chosen, missing = [], Counter()
    total = Counter()
    for _, number, _, weight in index:
        total[number] += weight
    for entry in index:
        if missing[entry[1]] <= (1 - agreement) * total[entry[1]] + 1e-9:
            chosen.append(entry)
            missing[entry[1]] += entry[3]
    return chosen


def _as_words(text: Column) -> Column:
    """Text split at non-word characters, ASCII letters in lower case.

    The first and the last element are empty where the text begins or ends
    with a non-word character. The two characters outside ASCII whose lower
    case holds an ASCII letter are replaced first, so that they stay foreign.
    """
    kelvin_sign, dotted_i = "\u212a", "\u0130"
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(kelvin_sign), F.lit("\u0138")), F.lit(dotted_i), F.lit("\u0131"))
    return F.split(F.lower(plain), NON_WORD)


def _all_at(words: Column, start: Column, expected: list[tuple[int, str]]) -> Column:
    """Whether each expected word stands at its distance from ``start``."""
    found = F.lit(True)
    for distance, word in expected:
        found = found & F.get(words, start + distance).eqNullSafe(word)
    return found


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[Template, ...] = TEMPLATES,
    rare_per_template: int = 8,
    agreement: float = 0.6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every document.

    A template counts as found where at least ``agreement`` of its indexed
    words' weight stands at matching relative positions. Returns ``key``,
    ``n_words``, ``n_phrases`` (places of plain phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of those places),
    ``phrase_labels``, ``labels`` (both sorted and comma-joined) and
    ``score`` (best agreement of a template found; 1 for a plain phrase).
    """
    index = rare_word_index(templates, rare_per_template)
    postings: dict[str, list[tuple[int, int]]] = {}
    for word, number, position, _ in anchors(index, agreement):
        postings.setdefault(word, []).append((number, position))
    # The longest word of a phrase stands for it in the scan.
    phrase_words = {phrase: phrase.split() for phrase in phrases}
    phrase_anchor = {phrase: max(range(len(w)), key=lambda at, w=w: len(w[at])) for phrase, w in phrase_words.items()}
    watched = sorted(set(postings) | {w[phrase_anchor[phrase]] for phrase, w in phrase_words.items()})
    margin, kinds = max(len(t.words.split()) for t in templates), len(templates)

    words, hits = F.col("_words"), F.col("_hits")
    split = documents.select(F.col(key), _as_words(F.col(text)).alias("_words"))
    scanned = split.select(
        key,
        "_words",
        F.filter(
            F.transform(words, lambda word, at: F.when(word.isin(watched), F.struct(at.alias("at"), word.alias("word")))),
            lambda hit: hit.isNotNull(),
        ).alias("_hits"),
    )

    # Template candidates, one number each for template and start.
    posting_map = F.create_map(
        *[x for word, places in postings.items() for x in (
            F.lit(word), F.array(*[F.struct(F.lit(n).alias("template"), F.lit(p).alias("position")) for n, p in places]))]
    )
    votes = F.flatten(F.transform(
        F.filter(hits, lambda hit: hit["word"].isin(sorted(postings))),
        lambda hit: F.transform(
            posting_map[hit["word"]],
            lambda place: (hit["at"] - place["position"] + margin) * kinds + place["template"],
        ),
    ))

    def agreement_at(start: Column, number: int) -> Column:
        """Share of the template's indexed weight that stands at its relative positions."""
        entries = [(word, position, weight) for word, n, position, weight in index if n == number]
        whole = sum(weight for *_, weight in entries)
        found = [F.when(F.get(words, start + p).eqNullSafe(word), w / whole).otherwise(0.0) for word, p, w in entries]
        return sum(found[1:], found[0])

    def judged(vote: Column) -> Column:
        start = (vote / kinds).cast("int") - margin
        result = F.lit(0.0)
        for number, template in enumerate(templates):
            key_words = template.key_phrase.split()
            first = _position(template.words.split(), key_words)
            holds = _all_at(words, start, [(first + i, word) for i, word in enumerate(key_words)])
            result = F.when((vote % kinds == number) & holds, agreement_at(start, number)).otherwise(result)
        return F.struct((vote % kinds).alias("template"), result.alias("agreement"))

    def starts_of(phrase: str) -> Column:
        parts, anchor = phrase_words[phrase], phrase_anchor[phrase]
        return F.transform(
            F.filter(hits, lambda hit: (hit["word"] == parts[anchor]) & _all_at(words, hit["at"] - anchor, list(enumerate(parts)))),
            lambda hit: hit["at"] - anchor,
        )

    found = scanned.select(
        key,
        (F.get(words, F.lit(0)) == "").cast("int").alias("_lead"),
        F.size(words).alias("_size"),
        (F.element_at(words, -1) == "").cast("int").alias("_trail"),
        F.filter(F.transform(F.array_distinct(votes), judged), lambda x: x["agreement"] >= agreement).alias("_templates"),
        F.array(*[F.struct(F.lit(label).alias("label"), starts_of(phrase).alias("starts")) for phrase, label in phrases.items()]).alias("_phrases"),
    )
    placed = found.withColumn("_starts", F.flatten(F.transform("_phrases", lambda p: p["starts"])))
    names = F.array(*[F.lit(t.label) for t in templates])
    of_phrases = F.transform(F.filter("_phrases", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])
    of_templates = F.transform("_templates", lambda t: F.get(names, t["template"].cast("int")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return placed.select(
        key,
        F.greatest(F.col("_size") - F.col("_lead") - F.col("_trail"), F.lit(0)).cast("long").alias("n_words"),
        F.size("_starts").cast("long").alias("n_phrases"),
        (F.array_min("_starts") - F.col("_lead")).cast("long").alias("first_word"),
        (F.array_max("_starts") - F.col("_lead")).cast("long").alias("last_word"),
        joined(of_phrases).alias("phrase_labels"),
        joined(F.concat(of_phrases, of_templates)).alias("labels"),
        F.when(F.size("_starts") > 0, 1.0)
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("_templates", lambda t: t["agreement"])), F.lit(0.0))))
        .alias("score"),
    )


def _position(words: list[str], part: list[str]) -> int:
    """Where ``part`` stands in ``words``."""
    return next(at for at in range(len(words)) if words[at : at + len(part)] == part)
