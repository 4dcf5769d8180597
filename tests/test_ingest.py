"""Ingestion of landed lines: typing rules on malformed input (lines made up for the test)."""

from __future__ import annotations

import datetime as dt

from agora.sources.json_events import ingest_event_lines

GOOD = (
    '{"timestamp": "2024-01-01T10:00:00.123456Z", "user_id": "usr_1", "user_city": "Paris", '
    '"product_id": "prod_1", "product_cat": "Mode", "seller_id": "sel_1", "action_type": "AIME", "price": 20.5'
)

LINES = [
    ("f", 1, GOOD + ', "session": "s-1"}'),  # unknown field ignored
    ("f", 2, GOOD.replace('"price": 20.5', '"price": "12,5 EUR"') + "}"),  # text in the double column
    ("f", 3, GOOD.replace('"user_id": "usr_1"', '"user_id": 42') + "}"),  # number in a string column
    ("f", 4, GOOD.replace("2024-01-01T10:00:00.123456Z", "01/01/2024 10h00") + "}"),  # unparseable time
    ("f", 5, '{"timestamp": "2024-01-01T11:00:00+01:00", "price": 3}'),  # offset; missing fields
    ("f", 6, '{"timestamp": "2024-01-01T10:0'),  # truncated
    ("f", 7, "   "),  # blank
    ("f", 8, "[1, 2]"),  # not an object
    ("f", 9, '{"timestamp": "2024-01-01T10:00:00", "user_city": "Ville \\u00e0 \\"guillemets\\""}'),  # no zone
    ("f", 1, GOOD + ', "session": "s-1"}'),  # the same physical line delivered twice
]


def test_typing_rules(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in ingest_event_lines(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert rows[1].price == 20.5 and rows[1].timestamp == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert rows[2].price is None and rows[2].user_id == "usr_1"
    assert rows[3].user_id == "42"
    assert rows[4].timestamp is None and rows[4].user_id == "usr_1"
    assert rows[5].timestamp == dt.datetime(2024, 1, 1, 10, 0) and rows[5].price == 3.0 and rows[5].user_id is None
    assert all(getattr(rows[6], f) is None for f in ("timestamp", "user_id", "price"))
    assert all(getattr(rows[8], f) is None for f in ("timestamp", "user_id", "price"))
    assert rows[9].timestamp is None and rows[9].user_city == 'Ville à "guillemets"'


def test_ingest_job_on_stored_lines(spark, data_root):
    from agora.plans.ingest import ingest_event_files
    import os

    result = ingest_event_files(spark, os.path.join(data_root, "sf0.01"))
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "event_lines.parquet"))
    distinct_nonblank = raw.dropDuplicates(["file_name", "line_no", "line"]).where("trim(line) != ''").count()
    assert result.count() == distinct_nonblank
    assert result.select("file_name", "line_no").distinct().count() == result.count()


def _brute_force(file_name, line_no, line):
    """The typing rules written out in plain Python."""
    import json
    import math
    import re

    fields = ["timestamp", "user_id", "user_city", "product_id", "product_cat", "seller_id", "action_type", "price"]
    try:
        doc = json.loads(line)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (file_name, line_no) + (None,) * 8
    out = []
    ts = doc.get("timestamp")
    value = None
    if isinstance(ts, str) and re.match(
        r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$", ts
    ):
        parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        value = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    out.append(value)
    for name in fields[1:-1]:
        v = doc.get(name)
        if isinstance(v, str):
            out.append(v)
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append(str(v))
        else:
            out.append(None)
    price = doc.get("price")
    ok = isinstance(price, (int, float)) and not isinstance(price, bool) and math.isfinite(price)
    out.append(float(price) if ok else None)
    return (file_name, line_no, *out)


def test_ingest_matches_plain_python_parse(spark, data_root):
    import os

    from agora.sources.tables import read_event_lines

    for folder in ("sf0.01", "odd"):
        raw = read_event_lines(spark, os.path.join(data_root, folder))
        lines = {(r.file_name, r.line_no, r.line) for r in raw.collect()}
        expected = sorted(
            (_brute_force(*key) for key in lines if key[2] is not None and key[2].strip() != ""), key=repr
        )
        got = sorted((tuple(r) for r in ingest_event_lines(raw).collect()), key=repr)
        assert len(got) == len(expected)
        assert got == expected


def test_the_archive_accounts_for_every_line(spark, data_root):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from agora import schema as S
    from agora.operators.quality import with_reason
    from agora.plans.ingest import archive_landed_events, ingest_event_files

    for name in ("sf0.01", "odd"):
        folder, out = os.path.join(data_root, name), tempfile.mkdtemp(prefix="agora-archive-")
        report = archive_landed_events(spark, folder, out).cache()
        total = report.agg(*[F.sum(c).alias(c) for c in report.columns[1:]]).first()
        assert total.lines == total.blank_lines + total.invalid_lines + total.repeated_lines + total.archived_lines
        valid = with_reason(ingest_event_files(spark, folder)).where("reason is null")
        assert total.archived_lines == valid.select(*S.EVENT_FIELDS).distinct().count()
        assert total.invalid_lines == spark.read.parquet(f"{out}/quarantine").count()
        assert report.where("repeated_lines < 0").count() == 0
        again = archive_landed_events(spark, folder, out)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, report.collect()))


def test_the_archive_keeps_the_events_of_deleted_files(spark):
    import tempfile

    from agora.plans.ingest import archive_landed_events

    line = lambda user: GOOD.replace("usr_1", user) + "}"
    later_day = line("usr_3").replace("2024-01-01", "2024-01-02")
    runs = [  # made-up files; each run finds only the newest ones
        [("b", 1, line("usr_1")), ("b", 2, line("usr_2")), ("b", 3, "broken")],
        [("c", 1, line("usr_2")), ("c", 2, later_day), ("c", 3, "broken too"), ("a", 1, line("usr_1"))],
    ]
    out = tempfile.mkdtemp(prefix="agora-archive-")
    for rows in [*runs, runs[1], runs[0]]:
        data = tempfile.mkdtemp(prefix="agora-landed-")
        spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{data}/event_lines.parquet")
        report = {r.file_name: tuple(r)[1:] for r in archive_landed_events(spark, data, out).collect()}
    archive = spark.read.parquet(f"{out}/archive").select("user_id", "file_name").collect()
    assert sorted(map(tuple, archive)) == [("usr_1", "a"), ("usr_2", "b"), ("usr_3", "c")]
    assert sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["broken", "broken too"]
    assert report == {"b": (3, 0, 1, 1, 1)}
