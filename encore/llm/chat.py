"""Format conversations with a chat template and find each turn by rendering prefixes.

The template is a black box: a function from turns ``(role, text)`` to one string.
Each conversation is rendered one turn longer at a time.  What a rendering adds to
the one before is that turn's span; if it doesn't begin with the one before, the
template rewrites history and the spans mean nothing, which is reported.  Where a
turn's text begins inside its span is found by rendering the turn with two other
texts: the outputs part exactly there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Make a text free of control strings: a backslash goes between each ``<`` and
    ``|``, also where some stand there already, so that ``unescape`` is exact."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: Turns) -> str:
    """The default template: role and text between turn markers, one turn after another."""
    return "".join(f"{TURN_BEGIN}{role}\n{text}{TURN_END}\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns, unescaped, that ``render`` was given."""
    turns = []
    for part in formatted.split(f"{TURN_END}\n")[:-1]:
        role, _, text = part.removeprefix(TURN_BEGIN).partition("\n")
        turns.append((_plain_role(role), unescape(text)))
    return turns


def _safe_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _plain_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class Formatted:
    """A rendered conversation; ``texts`` has where each turn's text lies in it."""

    text: str
    texts: list[tuple[int, int]]
    rewrites_history: bool


def format_turns(turns: Turns, template: Callable[[Turns], str] = render) -> Formatted:
    """Render ``turns`` and locate every turn's text, with ``template`` as a black box."""
    before, spans = template([]), []
    for n, (role, text) in enumerate(turns, 1):
        done = turns[: n - 1]
        now = template(turns[:n])
        one, two = template([*done, (role, "0")]), template([*done, (role, "1")])
        begin = _common_prefix(one, two, len(before))
        end = begin + len(now) - len(one) + 1
        if not now.startswith(before) or now[begin:end] != text:
            return Formatted(template(turns), [], True)
        spans.append((begin, end))
        before = now
    return Formatted(before, spans, False)


def _common_prefix(one: str, two: str, start: int) -> int:
    at = start if one[:start] == two[:start] else 0
    while at < min(len(one), len(two)) and one[at] == two[at]:
        at += 1
    return at


def _format(template: Callable[[Turns], str], loss_role: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, turns in zip(batch.column(0), batch.column(1)):
                safe = [(_safe_role(t["role"]), escape(t["text"])) for t in turns.as_py()]
                found = format_turns(safe, template)
                mask = [span for span, (role, _) in zip(found.texts, safe) if role == loss_role]
                row = {"id": conv.as_py(), "formatted": found.text, "loss_spans": [list(s) for s in mask]}
                yield pa.RecordBatch.from_pylist([row | {"rewrites_history": found.rewrites_history}], schema=_ROW)

    return rows


_ROW = pa.schema(
    [
        ("id", pa.int64()),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.list_(pa.int64()))),
        ("rewrites_history", pa.bool_()),
    ]
)


def format_conversations(
    turns: DataFrame,
    template: Callable[[Turns], str] = render,
    loss_role: str = "assistant",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(id_col, formatted, loss_spans, rewrites_history)``, one row per conversation.

    ``loss_spans`` are the places ``[begin, end)``, in code points, of the texts of
    ``loss_role``; control strings in texts and roles are escaped.  Turns are in order of
    ``turn_col``, NULL first; rows that repeat a turn are all kept, ordered by role
    and text.  NULL roles and texts count as empty.  With a template that rewrites
    history there are no spans.  Rows with a NULL id are one conversation; other
    columns are ignored.
    """
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "id long, formatted string, loss_spans array<array<long>>, rewrites_history boolean"
    return grouped.mapInArrow(_format(template, loss_role), schema).withColumnRenamed("id", id_col)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["formatted"])
            loss = "".join(unescape(row["formatted"][begin:end]) for begin, end in row["loss_spans"])
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, loss)]
            rows.append((row["id"], len(turns), digests[0], len(loss), digests[1], len(row["formatted"])))
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_DIGESTS)


_DIGESTS = pa.schema(
    [
        ("id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def format_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read conversations back from their formatted text and digest what was found.

    ``(id_col, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``:
    the turns' digest is of role, line feed, text and line feed for each, the
    loss digest of all text under the loss spans, both unescaped.
    """
    schema = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans")
    return rows.mapInArrow(_read_back, schema).withColumnRenamed("id", id_col)
