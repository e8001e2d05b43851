"""Chat transcripts from event logs: fold the events of every message, then render with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that chat models read as markup.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: An invisible character that, put after a control string's first one, makes it plain text.
GUARD = "⁠"
PLAIN = re.compile("|".join(f"(?<={re.escape(x[0])}){GUARD}*(?={re.escape(x[1:])})" for x in CONTROL))
GUARDED = re.compile("|".join(f"(?<={re.escape(x[0])}){GUARD}+(?={re.escape(x[1:])})" for x in CONTROL))
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)

FORMATTED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_length", pa.int32())])


def escape(text: str) -> str:
    """Add one guard to every control string, guarded or not."""
    return PLAIN.sub(lambda found: found[0] + GUARD, text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return GUARDED.sub(lambda found: found[0][1:], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and start and length (code points) of what the loss covers: all of an assistant's text."""
    head, body = f"<|im_start|>{escape(role.encode('unicode_escape').decode())}\n", escape(text)
    return f"{head}{body}<|im_end|>\n", len(head), len(body) if role == "assistant" else 0


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role).encode().decode("unicode_escape"), unescape(text)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    rows, size = [], 0
    for key, of_message in groupby(events, key=lambda row: row[:3]):
        role, parts = "", []
        for *_, action, said_by, text in of_message:
            role = role if said_by is None else said_by
            if action != "delta":  # an edit or a regeneration replaces what was there
                parts.clear()
            parts.append(text or "")
        rows.append((*key, *render(role, "".join(parts))))
        size += len(rows[-1][3])
        if size > 1 << 24:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), FORMATTED, strict=True)], schema=FORMATTED)


def format_chats(events: DataFrame) -> DataFrame:
    """A rendered turn per message: ``conv_id, turn, message, formatted, loss_start, loss_length``.

    ``events`` is a log: ``conv_id, turn``, ``message`` (long, tells apart what
    shares a turn), ``seq`` (order within the message), ``action``, ``role`` and
    ``text``.  A ``delta`` appends its text to the message.  Any other action
    (an edit, a regeneration) starts the message anew with its text.  The last
    role that is not null counts.

    The turns of a conversation by ``turn`` (nulls last), then ``message``, end
    to end are its transcript.  Messages are dealt out one by one, so a long
    conversation spreads over tasks.  Null texts and roles are empty; events that
    repeat a ``seq`` are ordered by action and text; an empty log gives no rows.
    """
    log = events.select(*(F.col(x).cast("long") for x in ("conv_id", "turn", "message", "seq")), "action", "role", "text")
    ordered = log.repartition("conv_id", "turn", "message").sortWithinPartitions("conv_id", "turn", "message", "seq", "action", "text").drop("seq")
    return ordered.mapInArrow(_fold, "conv_id long, turn long, message long, formatted string, loss_start int, loss_length int")


def in_order(turns: DataFrame) -> DataFrame:
    """Rows of ``format_chats`` with each conversation together and in order, to be read as a stream."""
    return turns.repartition("conv_id").sortWithinPartitions(F.asc("conv_id"), F.asc_nulls_last("turn"), F.asc("message"))
