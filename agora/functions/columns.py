"""Scalar column functions, all native Spark expressions (no Python UDF)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from agora import schema as S

_DURATION = re.compile(r"^\s*(\d+)\s+(microsecond|millisecond|second|minute|hour|day|week)s?\s*$", re.I)

# Length of each duration unit in microseconds.
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(duration: str) -> int:
    """Length of a duration such as ``"5 minutes"`` in microseconds."""
    match = _DURATION.match(duration)
    if not match:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(match.group(1)) * _UNIT_MICROS[match.group(2).lower()]


def interval(duration: str) -> Column:
    """A day-time interval literal from a duration such as ``"5 minutes"``."""
    micros = duration_micros(duration)
    seconds, frac = divmod(micros, 1_000_000)
    return F.expr(f"INTERVAL '{seconds}.{frac:06d}' SECOND")


def horizon_start(ts: Column, horizon: str = S.DEFAULT_HORIZON) -> Column:
    """Start of the active horizon that ends at ``ts``: ``ts - horizon``."""
    return ts - interval(horizon)


def user_label(city: Column) -> Column:
    """Buyer label ``Acheteur (<city>)``; a null city gives a null label."""
    return F.concat(F.lit(S.USER_LABEL_PREFIX), city, F.lit(S.USER_LABEL_SUFFIX))


def zero_if_null(c: Column) -> Column:
    """Numeric nulls become 0."""
    return F.coalesce(c, F.lit(0))


def vertex_kind(vertex_type: Column) -> Column:
    """Kind in words: ``User`` is a buyer, ``Seller`` a seller, anything else a product."""
    return (
        F.when(vertex_type == F.lit(S.TYPE_USER), F.lit("Acheteur"))
        .when(vertex_type == F.lit(S.TYPE_SELLER), F.lit("Vendeur"))
        .otherwise(F.lit("Produit"))
    )


def vertex_size(vertex_type: Column, degree: Column) -> Column:
    """Drawn size ``12 + min(2 * degree, 20)``; products are drawn as boxes, without size."""
    size = F.lit(12) + F.least(F.lit(2) * zero_if_null(degree), F.lit(20))
    return F.when(~F.coalesce(vertex_type == F.lit(S.TYPE_PRODUCT), F.lit(False)), size.cast("bigint"))


def double_text(x: Column) -> Column:
    """A double as the shortest decimal text, without exponent and without a final ``.0``.

    ``300.0`` gives ``300`` and ``118.25`` gives ``118.25``; where Spark prints
    an exponent, the decimal point is moved within the text.
    """
    text = x.cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    exponent = part(4).try_cast("int")
    decimals = F.regexp_replace(part(3), r"^0$", "")
    digits = F.concat(part(2), decimals)
    large = F.concat(
        F.substring(F.rpad(digits, exponent + 1, "0"), F.lit(1), exponent + 1),
        F.when(F.length(decimals) > exponent, F.concat(F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))).otherwise(F.lit("")),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.concat(part(1), F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), expanded).otherwise(F.regexp_replace(text, r"\.0$", ""))


def edge_caption(relationship: Column, price: Column) -> Column:
    """Caption of a drawn edge: the action in words, with the price for a purchase."""
    purchase = F.when(price.isNull(), F.lit("achat")).otherwise(
        F.concat(F.lit("achat ("), double_text(price), F.lit(" €)"))
    )
    return (
        F.when(relationship == F.lit(S.ACTION_LIKE), F.lit("aime"))
        .when(relationship == F.lit(S.ACTION_INTENT), F.lit("vouloir acheter"))
        .when(relationship == F.lit(S.ACTION_PURCHASE), purchase)
        .when(relationship == F.lit(S.RELATION_OFFER), F.lit("propose"))
        .otherwise(F.lit(""))
    )


def edge_weight(relationship: Column) -> Column:
    """Line weight of a drawn edge: 2.2 for an intent, 3.5 for a purchase, 1.3 otherwise."""
    return (
        F.when(relationship == F.lit(S.ACTION_INTENT), F.lit(2.2))
        .when(relationship == F.lit(S.ACTION_PURCHASE), F.lit(3.5))
        .otherwise(F.lit(1.3))
    )


def edge_key(src: Column, dst: Column, relationship: Column) -> Column:
    """Text key ``src_dst_relationship``; a null part is written ``null``."""
    parts = [F.coalesce(c, F.lit("null")) for c in (src, dst, relationship)]
    return F.concat_ws("_", *parts)


def snapshot_time(as_of: str | None = None) -> Column:
    """Publication time as ISO text: the given text, or the current UTC time."""
    if as_of is not None:
        return F.lit(as_of)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


# Precomposed accented lower-case Latin letters and their plain letters, in
# matching order, for folding city spellings.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def canonical_text(c: Column) -> Column:
    """A spelling-insensitive form: lower case, no accents, single spaces, trimmed.

    Decomposed accents (combining marks) are dropped, precomposed ones folded
    to their plain letter, and any run of Unicode white space becomes one
    space, so ``" Saint-Étienne"``, ``"saint-etienne"`` and a decomposed
    ``"Saint-E\u0301tienne"`` agree. An empty result is null.
    """
    lowered = F.lower(c)
    unmarked = F.regexp_replace(lowered, r"\p{M}+", "")
    folded = F.translate(unmarked, ACCENTED, PLAIN)
    ligatures = F.regexp_replace(F.regexp_replace(folded, "œ", "oe"), "æ", "ae")
    spaced = F.trim(F.regexp_replace(ligatures, r"(?U)\s+", " "))
    return F.when(spaced != F.lit(""), spaced)
