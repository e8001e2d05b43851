"""What written chat transcripts say, read back turn by turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm.chat import format_chats, in_order, parse, unescape
from pricelake.llm.staging import new_folder, stage


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "formatted", "loss_start", "loss_length")), strict=True))
    found = []
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        said, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, start, length in turns:
            role, text = parse(formatted)
            target = unescape(formatted[start : start + length])
            said.update(f"{role}\n{text}\n".encode())
            learned.update(target.encode())
            n_turns, loss_chars, formatted_chars = n_turns + 1, loss_chars + len(target), formatted_chars + len(formatted)
        found.append({"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(), "formatted_chars": formatted_chars})
    if found:
        yield pa.RecordBatch.from_pylist(found)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Write the transcripts of an event log (see ``format_chats``), read them back and digest each.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn, a
    line end after each), ``loss_chars`` and ``loss_sha256`` (all text under the
    loss mask) and ``formatted_chars``.  A conversation streams through its
    digest turn by turn, so its length does not matter.
    """
    written = stage(format_chats(events), new_folder(events.sparkSession, "transcripts"), "turns")
    return in_order(written).mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
