"""Chat formatting by incremental rendering of a black-box template.

A template is any function that turns a list of turns into one string. It is
never asked where a turn went. Instead, successive prefixes of a conversation
are rendered and consecutive outputs compared: what a longer prefix adds is
the span of its last turn. A second rendering of the same prefix with a marker
in place of the last text shows where inside that span the text stands. A
template whose longer output does not begin with the shorter one has rewritten
history; such spans would be wrong, so it is reported as an error.

Rendering prefixes costs the square of a conversation's length, so a template
may declare ``context``, the number of turns before a turn that its rendering
can depend on. Then only that many turns are rendered again for each new one,
and the whole conversation once more, in long stretches, to see that it equals
the joined parts: a template that looks back further, within a stretch, is
reported as well.

A conversation of any length is read as a sorted stream of turns and gives one
row per turn, so that it never has to fit into one row or into memory.

Texts can contain the template's own control strings. They are escaped
reversibly before rendering and unescaped when a conversation is read back.

Defined results: turns sort by number, then role, then text, nulls first; a
null text or role is empty; repeated rows are turns of their own; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, tee

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

Turn = tuple[str, str]
MARKER = "\x00text\x00"
# Characters of a conversation that are rendered again at once, which bounds memory.
STRETCH = 1 << 24


class HistoryRewritten(ValueError):
    """The template changed earlier turns when a later one was added."""


@dataclass(frozen=True)
class Template:
    """A black-box rendering function and how far back a turn's rendering can look."""

    render: Callable[[list[Turn]], str]
    context: int | None = None
    # Escaped role and text of a turn from what it added to the output.
    read: Callable[[str], Turn] | None = None


def _render_marked_turns(turns: list[Turn]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


# The role ends at the first line break without a backslash.
_MARKED_TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def _read_marked_turn(added: str) -> Turn:
    found = _MARKED_TURN.fullmatch(added)
    if not found:
        raise ValueError("not a turn of this template")
    return found[1], found[2]


MARKED_TURNS = Template(_render_marked_turns, context=1, read=_read_marked_turn)


def escape(text: str) -> str:
    """Break up control strings (``<|``) with a backslash; backslashes are doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    """Roles stand on a line of their own, so their line breaks get a backslash too."""
    return escape(role).replace("\n", "\\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class Span:
    """A turn in the formatted conversation: all of it, and its text alone."""

    start: int
    text_start: int
    text_end: int
    end: int


def format_each(
    turns: Iterable[Turn], template: Template = MARKED_TURNS, stretch: int = STRETCH
) -> Iterator[tuple[str, Span]]:
    """What every turn adds to the formatted conversation, and its span there."""
    size = checked = 0
    earlier: deque[Turn] = deque(maxlen=template.context)
    again: list[Turn] = []
    parts: list[str] = []

    def check() -> None:
        if again and template.render(again) != "".join(parts):
            raise HistoryRewritten("the turns rendered together differ from their joined parts")
    for at, turn in enumerate(turns):
        role, text = escape_role(turn[0]), escape(turn[1])
        known = list(earlier)
        before = template.render(known) if known else ""
        after = template.render([*known, (role, text)])
        marked = template.render([*known, (role, MARKER)])
        if not after.startswith(before) or not marked.startswith(before):
            raise HistoryRewritten(f"turn {at} changed the rendering of earlier turns")
        added, header = after[len(before) :], marked.find(MARKER, len(before)) - len(before)
        if header < 0:
            raise HistoryRewritten(f"turn {at} does not show its text")
        tail = len(marked) - len(before) - header - len(MARKER)
        yield added, Span(size, size + header, size + len(added) - tail, size + len(added))
        size += len(added)
        earlier.append((role, text))
        if template.context is not None:
            again.append((role, text))
            parts.append(added)
            if size - checked >= stretch:
                check()
                again, parts, checked = list(earlier), [template.render(list(earlier))] if earlier else [], size
    check()


def format_turns(turns: list[Turn], template: Template = MARKED_TURNS) -> tuple[str, list[Span]]:
    """Render escaped ``turns``; the output and one span per turn."""
    found = list(format_each(turns, template))
    return "".join(added for added, _ in found), [span for _, span in found]


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Key and rows of every conversation in a sorted stream, which may span batches."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_rows: int = 5000, max_chars: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*held, strict=True), schema, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in columns], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= max_rows or chars >= max_chars:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def format_conversations(
    conversations: DataFrame,
    template: Template = MARKED_TURNS,
    learn_from: str = "assistant",
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per turn: its place ``at`` in the conversation and what it adds, ``formatted``.

    The ``formatted`` parts of a conversation in order are its training text.
    ``start`` and ``end`` tell where the turn's own text stands in its part,
    in code points, ``offset`` where the part stands in the conversation, and
    ``loss`` whether the model should learn to write the text.
    """
    chosen = conversations.select(F.col(key), F.col(turn).alias("_turn"), F.col(role).alias("_role"), F.col(text).alias("_text"))
    schema = chosen.select(
        key, *[F.lit(0).cast("long").alias(c) for c in ("at", "offset", "start", "end")],
        F.lit(False).alias("loss"), F.lit("").alias("role"), F.lit("").alias("formatted"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, turns in _by_conversation(batches):
                said, rendered = tee((said_by or "", said or "") for *_, said_by, said in turns)
                for at, ((own, _), (added, s)) in enumerate(zip(said, format_each(rendered, template), strict=True)):
                    yield conversation, at, s.start, s.text_start - s.start, s.text_end - s.start, own == learn_from, own, added

        return _batches(rows(), to_arrow_schema(schema))

    return chosen.repartition(F.col(key)).sortWithinPartitions(key, "_turn", "_role", "_text").mapInArrow(run, schema)


def read_back(
    formatted: DataFrame,
    template: Template = MARKED_TURNS,
    learn_from: str = "assistant",
    key: str = "conv_id",
    in_order: bool = False,
) -> DataFrame:
    """Digests of formatted conversations, read from the formatted text alone.

    Roles, texts and what the model should learn to write are all parsed from
    the output, which shows that nothing was lost. ``turns_sha256`` covers role
    and text of every turn, ``loss_sha256`` the learned texts, unescaped. Rows
    that come straight from :func:`format_conversations` are ``in_order`` and
    need no further shuffle.
    """
    if template.read is None:
        raise ValueError("the template has no way to read its turns")
    schema = formatted.select(
        key, F.lit(0).cast("long").alias("n_turns"), F.lit("").alias("turns_sha256"), F.lit(0).cast("long").alias("loss_chars"),
        F.lit("").alias("loss_sha256"), F.lit(0).cast("long").alias("formatted_chars"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, turns in _by_conversation(batches):
                whole, learned = hashlib.sha256(), hashlib.sha256()
                n = loss_chars = chars = 0
                for _, part in turns:
                    role, text = map(unescape, template.read(part))
                    whole.update(f"{role}\n{text}\n".encode())
                    if role == learn_from:
                        learned.update(text.encode())
                        loss_chars += len(text)
                    n, chars = n + 1, chars + len(part)
                yield conversation, n, whole.hexdigest(), loss_chars, learned.hexdigest(), chars

        return _batches(rows(), to_arrow_schema(schema))

    if not in_order:
        formatted = formatted.repartition(F.col(key)).sortWithinPartitions(key, "at")
    return formatted.select(key, "formatted").mapInArrow(run, schema)
