"""Secret detection: known forms of credentials, and strings too random to be text.

Three *forms* are looked up as patterns: assignments to a name such as
``password``, cloud access keys, and long hexadecimal strings. Beside these,
every long run of letters and digits goes through a battery of randomness
tests. The run's encoding (decimal, hexadecimal, base 32, one-case, base 64) is
inferred from its characters, and each test measures how far the run is from
what ordinary text would show in that encoding:

* *uniformity*: the chi-squared statistic of its characters over the alphabet;
* *runs*: changes between small letters, capitals and digits;
* *serial correlation* of neighbouring characters' places in the alphabet, which
  speaks against randomness where it is high, as in alphabets and counters.

The tests' distances are joined into one p-value. A document may hold many
long words and identifiers, so its runs are judged together: the
Benjamini-Hochberg procedure bounds the share of false finds among them, with
p-values weighted by length, since short runs carry little evidence.

Everything is built from Spark's own functions within each row; nothing is
shuffled. A place can be found in several ways, as a form and as random.

Positions count code points. Defined results: null and empty texts hold no
secrets; repeated rows each give a row; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Small-letter parts that every assignment holds one of.
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
LONG_RUN = r"[A-Za-z0-9+/_-]{20,}"
ASSIGNED_LENGTH = 6

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"

# Encoding by its characters, and what text in it looks like: its symbols, how much more often than by chance text
# repeats one, and the share of places at which identifiers change between capitals, small letters and digits.
ENCODINGS = (
    (r"^[0-9]+$", 10, 0.5, 0.2),
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.9, 0.2),
    (r"^[A-Za-z]+$", 52, 2.4, 0.4),
    (r"^[A-Z2-7]+$", 32, 1.1, 0.15),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 36, 1.5, 0.15),
)
OTHER_ENCODING = (64, 3.2, 0.3)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column, kind: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, value: total + value)


def _totals_before(values: Column) -> Column:
    """The total of all earlier elements for each one, by way of block totals."""

    def within(v: Column, width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int")), lambda b: _total(F.slice(v, b * width + 1, width)))
        block_starts = _let(blocks, lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b))))
        return _let(block_starts, lambda before: F.transform(
            v, lambda _, i: F.get(before, F.floor(i / width).cast("int")) + _total(F.slice(v, i - i % width + 1, i % width))))

    return _let(values, lambda v: _let(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda width: within(v, width)))


def _places(text: Column, pattern: str, matches: Column) -> Column:
    """``start`` and ``end`` of all matches of a pattern, from the lengths of what lies between them."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
    both = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), F.transform(matches, F.length).alias("size"))
    found = _let(both, lambda pairs: F.zip_with(
        pairs, _totals_before(F.transform(pairs, lambda p: p["gap"] + p["size"])),
        lambda p, before: F.struct((before + p["gap"]).alias("start"), (before + p["gap"] + p["size"]).alias("end"))))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<struct<start:long,end:long>>"))


def _uniformity(run: Column, n: Column, symbols: Column, repeats: Column) -> Column:
    """Standard deviations by which the chi-squared statistic lies below that of text (noncentral chi-squared)."""
    squares = _total(F.transform(F.array_distinct(F.split(run, "")), lambda c: F.pow(n - F.length(F.replace(run, c, F.lit(""))), F.lit(2))), "double")
    statistic, freedom, excess = symbols * squares / n - n, symbols - 1, n * repeats
    return (freedom + excess - statistic) / F.sqrt(2 * (freedom + 2 * excess))


def _changes(run: Column, usual: Column) -> Column:
    """Standard deviations by which changes of character kind lie above those of text."""
    kinds = F.translate(run, ALPHABET, "0" * 10 + "A" * 26 + "a" * 26)  # marks go
    places = F.greatest(F.length(kinds) - 1, F.lit(1))
    changes = F.length(F.regexp_replace(kinds, "0+|A+|a+", "r")) - 1
    return (changes - usual * places) / F.sqrt(usual * (1 - usual) * places)


def _order(run: Column, n: Column) -> Column:
    """Standard deviations by which the serial correlation lies above that of a random string, 0 if below."""
    places = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))

    def correlation(v: Column) -> Column:
        mean = _total(v, "double") / n
        spread = _total(F.transform(v, lambda x: x * x), "double") / n - mean * mean
        beside = _total(F.zip_with(F.slice(v, 1, n - 1), F.slice(v, 2, n - 1), lambda x, y: x * y), "double") / (n - 1)
        return F.when(spread > 1e-9, (beside - mean * mean) / spread).otherwise(1.0)

    return F.greatest(_let(places, correlation), F.lit(0.0)) * F.sqrt(n - 1)


def text_p_value(run: Column) -> Column:
    """How likely ordinary text would look as random as ``run``: an upper bound of the normal tail."""
    n = F.length(run)
    traits = F.array(*[F.lit(float(x)) for x in OTHER_ENCODING])
    for pattern, *values in reversed(ENCODINGS):
        traits = F.when(run.rlike(pattern), F.array(*[F.lit(float(x)) for x in values])).otherwise(traits)
    trait = lambda of, at: F.get(of, F.lit(at))
    evidence = _let(traits, lambda t: _uniformity(run, n, trait(t, 0), trait(t, 1)) + _changes(run, trait(t, 2)))
    joined = (evidence - _order(run, n)) / math.sqrt(2)
    return _let(joined, lambda z: F.when(z > 1, F.exp(-z * z / 2) / (z * math.sqrt(2 * math.pi))).otherwise(1.0))


def _false_discovery_bound(runs: Column, share: float) -> Column:
    """Greatest weighted p-value at which at most ``share`` of a document's finds are expected to be false."""
    ordered = F.array_sort(F.transform(runs, lambda r: r["p"]))
    passing = _let(ordered, lambda ps: F.filter(ps, lambda p, i: p * F.size(ps) <= (i + 1) * share))
    return F.coalesce(F.array_max(passing), F.lit(-1.0))


def scan_secrets(documents: DataFrame, false_share: float = 0.001, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document.

    Returns ``key`` and ``spans``, an array of ``start``, ``kind`` (0 for an
    assignment, 1 for an access key, 2 for a hexadecimal string, 3 for a random
    run) and ``end``, sorted. At most ``false_share`` of a document's random
    runs are expected to be ordinary text.
    """
    value, runs = F.col("_text"), F.col("_runs")
    nothing = F.array().cast("array<string>")
    named = F.lit(False)
    for part in ASSIGNED_NAMES:
        named = named | F.contains(F.col("_small"), F.lit(part))
    in_runs = lambda pattern: F.when(F.size(runs) > 0, F.regexp_extract_all(value, F.lit(pattern), F.lit(0))).otherwise(nothing)
    matched = (
        documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .select("*", F.lower("_text").alias("_small"), F.regexp_extract_all("_text", F.lit(LONG_RUN), F.lit(0)).alias("_runs"))
        .select(
            key, "_text", "_runs",
            F.when(named, F.regexp_extract_all(value, F.lit(ASSIGNMENT), F.lit(0))).otherwise(nothing).alias("_assigned"),
            in_runs(ACCESS_KEY).alias("_access"),
            in_runs(HEX_STRING).alias("_hex"),
        )
    )
    assigned = F.when(F.size("_assigned") > 0, F.transform(
        F.filter(
            F.arrays_zip(
                _places(value, ASSIGNMENT, F.col("_assigned")).alias("at"),
                F.regexp_extract_all(value, F.lit(ASSIGNMENT), F.lit(2)).alias("value"),
            ),
            lambda found: F.length(found["value"]) >= ASSIGNED_LENGTH,
        ),
        lambda found: found["at"],
    ))
    # Longer runs weigh more: p-values are divided by the length relative to the document's average.
    tested = F.when(F.size(runs) > 0, _let(_total(F.transform(runs, F.length)) / F.size(runs), lambda average: F.zip_with(
        runs, _places(value, LONG_RUN, runs),
        lambda run, at: F.struct((text_p_value(run) * average / F.length(run)).alias("p"), at.alias("at")))))
    random = _let(tested, lambda all_runs: _let(_false_discovery_bound(all_runs, false_share), lambda bound: F.transform(
        F.filter(all_runs, lambda r: r["p"] <= bound), lambda r: r["at"])))
    kinds = [assigned, _places(value, ACCESS_KEY, F.col("_access")), _places(value, HEX_STRING, F.col("_hex")), random]
    span = lambda kind: lambda at: F.struct(at["start"].alias("start"), F.lit(kind).alias("kind"), at["end"].alias("end"))
    empty = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    return matched.select(
        key, F.array_sort(F.concat(*[F.coalesce(F.transform(places, span(kind)), empty) for kind, places in enumerate(kinds)])).alias("spans")
    )


KIND_NAMES = ("assign", "access", "hex", "random")


def named_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(name) for name in KIND_NAMES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
