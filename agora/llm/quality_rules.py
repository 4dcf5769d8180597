"""Quality rules for documents, with cross-document line frequency.

Rules within a document count words, symbols, repeated lines and repeated
three-word windows. The rule across documents removes boilerplate: lines are
normalised and hashed, the distinct documents that carry each line are
counted per host, and a line above the limit counts as removed everywhere but
in the document of the smallest key. A document of which too little is left is
*depleted* and rejected.

Exact copies of one article carry the same lines without these being
boilerplate. So documents of a host with equal sets of lines count as one.

Words are runs of characters other than the ASCII blanks. Defined results: a
null or empty text has no words and fails the base rules; repeated rows are
judged each; a null host is a host of its own; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agora.llm.storage import stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Number of words that stand in a window of ``width`` words found at least twice."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    windows = ids[: len(ids) - width + 1]
    for step in range(1, width):
        # Renumbering keeps keys below the square of the text's length.
        if step > 1:
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * len(numbers) + ids[step : len(ids) - width + 1 + step]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(ids), bool)
    for step in range(width):
        covered[repeated + step] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[tuple[int, ...], dict[int, int]]:
    """The base measures of a text, and its lines as hash -> words in all their occurrences."""
    text = text or ""
    raw = text.encode()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen: Counter[int] = Counter()
    for line in lines:
        parts = line.lower().split()
        seen[xxh64_intdigest(b" ".join(parts)) >> 1] += len(parts)
    words = raw.split()
    blank = sum(text.count(c) for c in BLANKS)
    symbols = sum(text.count(c) for c in SYMBOLS)
    return (len(words), len(text) - blank, symbols, len(lines) - len(set(lines)), repeated_window_words(words)), seen


def measured(documents: DataFrame, host: str, key: str, text: str) -> DataFrame:
    """One row per document with a row number, its base measures and its hashed lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [measure(value.as_py()) for value in batch.column(2)]
            values = [pa.array([m[i] for m, _ in found], pa.int64()) for i in range(5)]
            rows = pa.array(range(row, row + len(found)), pa.int64())
            row += len(found)
            hashes = pa.array([list(seen) for _, seen in found], pa.list_(pa.int64()))
            words = pa.array([list(seen.values()) for _, seen in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), batch.column(1), *values, hashes, words],
                names=["_row", key, "_host", *[m.split()[0] for m in MEASURES.split(", ")], "_lines", "_line_words"],
            )

    kind = documents.schema[key].dataType.simpleString()
    chosen = documents.select(F.col(key), F.col(host).cast("string").alias("_host"), F.col(text))
    return chosen.mapInArrow(
        run, f"_row long, `{key}` {kind}, _host string, {MEASURES}, _lines array<long>, _line_words array<long>"
    )


def judge(
    documents: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_documents: int = 20,
    min_left: float = 0.2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Base measures and verdict of every document.

    ``base_failed`` marks fewer than ``min_words`` words or more than the
    share ``max_repeated`` of words in repeated windows. ``kept`` also needs
    the share ``min_left`` of words to stand outside lines that more than
    ``max_documents`` distinct documents of one host carry. ``removed_words``
    is the number of words in such lines.
    """
    table = stored(measured(documents, host, key, text), "measured-documents")
    lines = table.select(
        "_row",
        F.col(key).alias("_key"),
        F.coalesce(F.concat(F.lit("="), "_host"), F.lit("")).alias("_host"),  # no name is not an empty name
        F.xxhash64(F.sort_array("_lines")).alias("content"),
        F.explode(F.arrays_zip(F.col("_lines").alias("line"), F.col("_line_words").alias("words"))).alias("at"),
    ).select("_row", "_key", "_host", "at.line", "at.words", "content")
    distinct = lines.groupBy("_host", "line", "content").agg(F.min("_key").alias("first"))
    common = (
        distinct.groupBy("_host", "line")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first"))
        .where(F.col("documents") > max_documents)
        .select("_host", "line", "first")
    )
    removed = (
        lines.join(common, on=["_host", "line"])
        .where(~F.col("_key").eqNullSafe(F.col("first")))
        .groupBy("_row")
        .agg(F.sum("words").alias("removed_words"))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        table.drop("_lines", "_line_words")
        .join(removed, on="_row", how="left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
        .drop("_row", "_host")
    )
