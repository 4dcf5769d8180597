"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing only needs to know how many pieces of each length there are, and a
length is at most ``capacity``. So the instance that is solved is a histogram
of at most ``capacity`` numbers however large the corpus is:

1. **Dominance reduction** (Martello and Toth). A set of pieces that shares a
   sequence *dominates* when every other way to fill that sequence could be
   swapped for it at no loss. Three cases are recognised: a piece beside which
   nothing fits, two pieces that fill a sequence exactly, and the largest
   partner where at most one partner fits. Those sets are fixed for good,
   which shrinks the instance.
2. **Best fit** on what remains, longest pieces first, each into the fullest
   sequence that still has room.

The solved histogram says which places exist for each length; every piece
then takes the place that its rank among the pieces of its length gives it.
Ranks are counted per task while documents are cut and shifted by the counts
of the tasks before, so no task sees all pieces of a common length.

Defined results: a null or empty text is a document of the separator alone;
repeated documents are packed once each; an empty table gives no rows.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.storage import stored
from agora.llm.tokens import encode, load_encoding, local_copy

# (lengths in one sequence with their multiplicities, number of such sequences)
Pattern = tuple[tuple[tuple[int, int], ...], int]


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix every dominating set of one or two pieces; ``counts`` keeps the pieces left over."""
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            if not counts[length]:
                continue
            room = capacity - length
            counts[length] -= 1
            smallest = np.flatnonzero(counts[: room + 1])[:2]
            largest = int(np.flatnonzero(counts[: room + 1])[-1]) if len(smallest) else 0
            counts[length] += 1
            if not len(smallest):
                fixed.append((((length, 1),), int(counts[length])))
                counts[length] = 0
                changed = True
                continue
            two_least = 2 * smallest[0] if counts[smallest[0]] - (smallest[0] == length) > 1 else smallest.sum()
            one_partner = (len(smallest) == 1 and two_least == smallest[0]) or two_least > room
            if largest == room or one_partner:
                if largest == length:
                    n = int(counts[length]) // 2
                    fixed.append((((length, 2),), n))
                    counts[length] -= 2 * n
                else:
                    n = int(min(counts[length], counts[largest]))
                    fixed.append((((length, 1), (largest, 1)), n))
                    counts[[length, largest]] -= n
                changed = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    open_rooms: list[int] = []
    groups: dict[int, list[list]] = {}

    def put(room: int, content: tuple, n: int) -> None:
        if n:
            if room not in groups:
                bisect.insort(open_rooms, room)
            groups.setdefault(room, []).append([content, n])

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(open_rooms, length)
            if at < len(open_rooms):
                room = open_rooms[at]
                content, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], open_rooms[at]
            else:
                room, content, n = capacity, (), left
            each = room // length
            filled = min(n, left // each)
            put(room - each * length, (*content, (length, each)), filled)
            left -= filled * each
            if filled < n and left:
                put(room - left * length, (*content, (length, left)), 1)
                filled, left = filled + 1, 0
            if content:
                put(room, content, n - filled)
    return [(content, n) for same in groups.values() for content, n in same]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sequences that hold ``counts[length]`` pieces of each length."""
    left = np.array(counts, dtype=np.int64)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """Runs of places, sorted by length and first rank within it."""
    rows, taken, base = [], np.zeros(capacity + 1, np.int64), 0
    for content, n in patterns:
        offset = 0
        for length, each in content:
            rows.append((length, taken[length], base, each, offset))
            taken[length] += n * each
            offset += length * each
        base += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T, strict=True))


def cut_documents(
    documents: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    separator: int = 0,
    keep_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    Each document is its token ids followed by ``separator``. All pieces but
    the first have ``capacity`` tokens. ``bucket`` and ``nth`` number the
    pieces of one length within the task that cut them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(local_copy(ranks_path))
        bucket, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            ids_of: list[np.ndarray] = []
            for row, value in enumerate(batch.column(1)):
                ids = np.array([*encode(encoding, value.as_py()), separator], dtype="<u4")
                start, piece = 0, 0
                end = len(ids) % capacity or capacity
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((row, piece, start, len(part), zlib.crc32(part), seen[len(part)]))
                    seen[len(part)] += 1
                    if keep_ids:
                        ids_of.append(part)
                    start, end, piece = end, end + capacity, piece + 1
            if not rows:
                continue
            at, pieces, starts, lengths, sums, nth = zip(*rows, strict=True)
            columns = {
                key: batch.column(0).take(pa.array(at)),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "bucket": pa.array([bucket] * len(rows), pa.int32()),
                "nth": pa.array(nth, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.array(ids_of, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, bucket int, nth long"
    return documents.select(key, text).mapInArrow(cut, schema + (", ids array<int>" if keep_ids else ""))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece of :func:`cut_documents` its ``sequence_id`` and ``offset``.

    ``pieces`` must be a written table: it is read once for the histogram
    and once for the placement, and both must see the same rows.
    """
    per_task = pieces.groupBy("bucket", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    places = _places(plan_sequences(counts, capacity), capacity)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select("bucket", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, on=["bucket", "length"]).select(
        *[c for c in pieces.columns if c not in ("bucket", "nth")], (F.col("nth") + F.col("shift")).alias("rank")
    )
    first_run = np.searchsorted(places["length"], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            run = np.empty(len(rank), np.int64)
            for value in np.unique(length):
                of_length = length == value
                low, high = first_run[value], first_run[value + 1]
                run[of_length] = low + np.searchsorted(places["rank"][low:high], rank[of_length], "right") - 1
            nth = rank - places["rank"][run]
            sequence = places["sequence"][run] + nth // places["each"][run]
            offset = places["offset"][run] + nth % places["each"][run] * length
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(
    documents: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    separator: int = 0,
    keep_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece with its place."""
    cut = cut_documents(documents, ranks_path, capacity, separator, keep_ids, key, text)
    return pack_pieces(stored(cut, "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and its token ``ids``.

    Takes the result of :func:`pack_documents` with ``keep_ids``. A group is
    one sequence, so it holds at most ``capacity`` tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
