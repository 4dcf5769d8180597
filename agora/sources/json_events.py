"""Schema enforcement for landed JSON Lines events.

Two entry points share one rule set:

* :func:`read_event_files` reads JSON Lines files with Spark's JSON reader and
  the fixed eight-field schema (what a file-based job does).
* :func:`parse_event_lines` parses a column of raw lines, keeping the landing
  file and line number, with exact typing rules: a line that is not one JSON
  object gives all-null fields, a value of the wrong JSON type nulls only that
  field, unknown keys are ignored, and times must be ISO-8601 with ``Z`` or an
  offset (converted to UTC).

Parsing goes through Spark's VARIANT type, which keeps each value's JSON type
so that a quoted ``"12.5"`` is not taken for a number. All of it runs as
native expressions inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S

# ISO-8601 date-time with seconds optional, any fraction, and a zone that is
# either Z or a numeric offset (+hh:mm, +hhmm or +hh).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

_STRING_FIELDS = ("user_id", "user_city", "product_id", "product_cat", "seller_id", "action_type")


def _typed_fields(doc_col: str = "_doc") -> list[Column]:
    """The eight event fields extracted from a parsed VARIANT column."""

    def vtype(name: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(`{doc_col}`, '$.{name}'))")

    def as_text(name: str) -> Column:
        return F.expr(f"try_variant_get(`{doc_col}`, '$.{name}', 'string')")

    def number_text(name: str) -> Column:
        """A number as the line writes it: among the numbers behind that key, the one with the parsed value."""
        written = F.regexp_extract_all("line", F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        parsed = F.expr(f"try_variant_get(`{doc_col}`, '$.{name}', 'double')")
        return F.coalesce(F.get(F.filter(written, lambda text: text.try_cast("double") == parsed), F.lit(0)), as_text(name))

    fields: list[Column] = []
    ts_text = F.when(vtype("timestamp") == F.lit("STRING"), as_text("timestamp"))
    ts = F.when(ts_text.rlike(ISO_INSTANT), ts_text.try_cast("timestamp"))
    fields.append(ts.alias("timestamp"))
    for name in _STRING_FIELDS:
        t = vtype(name)
        value = F.when(t == F.lit("STRING"), as_text(name)).when(t.rlike(_NUMERIC_TYPES), number_text(name))
        fields.append(value.alias(name))
    price = F.when(
        vtype("price").rlike(_NUMERIC_TYPES),
        F.expr(f"try_variant_get(`{doc_col}`, '$.price', 'double')"),
    )
    price = F.when(~F.isnan(price) & (F.abs(price) != F.lit(float("inf"))), price)
    fields.append(price.alias("price"))
    by_name = {c: f for c, f in zip(S.EVENT_FIELDS, fields)}
    return [by_name[name] for name in S.EVENT_FIELDS]


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def is_one_object(line: Column) -> Column:
    """True for a line that is one JSON object and nothing else.

    The parser stops behind the first value of a text, so the line is parsed
    inside an array and inside an object: text behind the first value breaks
    at least one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).try_cast("array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}")))
    return line.rlike(r"^\s*\{") & (F.size(in_array) == 1) & in_object.isNotNull()


def parse_event_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed events from raw landed lines.

    ``lines`` has a ``line`` column plus the columns named in ``keep``, which
    are copied in front of the eight event fields. Blank lines give no row.
    """
    parsed = lines.where(~is_blank(F.col("line"))).select(
        *keep, "line", F.when(is_one_object(F.col("line")), F.try_parse_json(F.col("line"))).alias("_doc")
    )
    return parsed.select(*keep, *_typed_fields("_doc"))


def landed_lines(event_lines: DataFrame) -> DataFrame:
    """Physical landed lines: a file delivered twice repeats the same
    (file, line number, text) rows, which count once."""
    return event_lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no", "line"])


def ingest_event_lines(event_lines: DataFrame) -> DataFrame:
    """Typed events table from landed lines: one row per distinct non-blank line."""
    return parse_event_lines(landed_lines(event_lines))


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines event files read with the fixed schema; bad values become nulls."""
    return spark.read.schema(S.EVENT_SCHEMA).json(path)
