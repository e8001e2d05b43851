"""Repair the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import new_folder, stage

# What a repaired conversation may look like so far: nothing, or its last role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn gets, by what stands before it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns that may stay as they are, by what stands before them.
FITTING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 60
Costs = tuple[int, int, int, int]

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PLAN_SCHEMA = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of everything that can be done with a turn, in the letters' order.

    ``turn`` is the role's initial and the fault's (a blank for none).
    """
    initial, fault = turn
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if initial in FITTING[state]:
            yield "K", extra, FITTING[state][initial]
        yield "R", RENAME + extra, NEXT[state]


def _or_insert(costs: Iterable[int]) -> Costs:
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: What it costs to end a conversation, which must be empty or end with an assistant.
END = _or_insert((0, NEVER, NEVER, 0))


def costs_before(turn: str, after: Costs) -> Costs:
    """The least cost from before ``turn`` to the end, for every state, given that from after it."""
    return _or_insert(min(cost + after[then] for _, cost, then in _edits(turn, state)) for state in range(4))


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that give ``(s?(ua)+)?``; of several, the first in ASCII order.

    K keeps a turn, R renames its role, D deletes it, I inserts an empty one.

    Costs are found from the end backwards and kept only at every n-th turn, n
    being the root of their number.  The way forward finds each stretch's costs
    anew from the kept ones and takes the first letter that costs no more.
    """
    stretch = max(1, isqrt(len(turns)))
    costs, kept = END, {}
    for at in range(len(turns), 0, -1):
        if at % stretch == 0 or at == len(turns):
            kept[at] = costs
        costs = costs_before(turns[at - 1], costs)
    state, letters = START, []
    for start in range(0, len(turns), stretch):
        some = turns[start : start + stretch]
        after = [kept[start + len(some)]]
        for turn in reversed(some[1:]):
            after.append(costs_before(turn, after[-1]))
        for turn, then in zip(some, reversed(after), strict=True):
            here = costs_before(turn, then)
            while True:
                options = [(letter, to) for letter, cost, to in _edits(turn, state) if cost + then[to] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    options.append(("I", NEXT[state]))
                letter, state = min(options)
                letters.append(letter)
                if letter != "I":
                    break
    while END[state]:
        letters.append("I")
        state = NEXT[state]
    return costs[START], "".join(letters)


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and ``fault``: ``blank``, ``duplicate``, ``truncated`` or ``ok``, the first that applies.

    A blank text has no visible character, a duplicate repeats role and text of
    an earlier turn, a truncated text does not end a sentence.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role"), F.lit(" ")).alias("role"), F.coalesce(F.col("text"), F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    space = r"\x20\x09-\x0D"
    fault = F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(seen > 1, "duplicate").when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated").otherwise("ok")
    return rows.withColumn("fault", fault)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation together and by turn, to be read as a stream."""
    return rows.repartition("conv_id").sortWithinPartitions(F.asc("conv_id"), *first, F.asc_nulls_first("turn"), "role", "text", F.desc("fault"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        turns, numbers, first, last = [], 0, None, None
        for _, turn, initial, fault in rows:
            turns.append(initial + fault)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        faults = [sum(turn[1] == fault for turn in turns) for fault in "bdt"]
        illegal = sum(one[0] + two[0] not in ("su", "ua", "au") for one, two in zip(turns, turns[1:], strict=False))
        found.append((conv_id, last - first + 1 - numbers if numbers else 0, *faults, illegal, *cheapest_edits(turns)))
        if len(found) == 1000:
            yield _batch(found, PLAN_SCHEMA)
            found = []
    if found:
        yield _batch(found, PLAN_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """A row per conversation of ``mark_faults``: what is wrong and which edits mend it.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours (other than
    system-user, user-assistant, assistant-user), and ``cost`` and ``audit`` of
    ``cheapest_edits``.  A conversation passes through one task as a stream;
    two characters per turn are held.
    """
    short = _in_order(marked).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), F.substring("fault", 1, 1).alias("fault"))
    filled = short.withColumn("initial", F.when(F.col("initial") == "", " ").otherwise(F.col("initial")))
    return filled.mapInArrow(_plan, PLAN)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """Every conversation with its repaired roles and texts, one by one."""

    def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = START
        for letter in next(rows)[1]:
            if letter == "I":
                state = NEXT[state]
                yield ROLES[state], ""
                continue
            _, _, role, text = next(rows)
            if letter == "K":
                state = FITTING[state][role[0]]
                yield role, text
            elif letter == "R":
                state = NEXT[state]
                yield ROLES[state], text

    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        yield conv_id, edited(rows)


def _with_plans(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns in order, each conversation's edits before them."""
    nothing = F.lit(None).cast("string")
    edits = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"), F.lit("").alias("fault"), F.lit(0).alias("part"))
    both = edits.unionByName(marked.select("*", nothing.alias("audit"), F.lit(1).alias("part")))
    return _in_order(both, "part").select("conv_id", "audit", "role", "text")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (numbered from 0), ``role, text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, turns in _repaired(batches):
            for number, (role, text) in enumerate(turns):
                rows.append((conv_id, number, role, text))
                size += 64 + len(text)
                if size > 1 << 22:
                    yield _batch(rows, schema)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return _with_plans(marked, plans).mapInArrow(write, "conv_id long, turn long, role string, text string")


def repaired_digests(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of its repaired turns, each ``role:text``, joined by line ends."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, turns in _repaired(batches):
            said = hashlib.sha256()
            for number, (role, text) in enumerate(turns):
                said.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            found.append((conv_id, said.hexdigest()))
        if found:
            yield _batch(found, schema)

    return _with_plans(marked, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` and ``repaired_sha256`` for every ``conv_id`` of ``conversations``.

    ``turns`` has ``conv_id, turn, role, text``; a conversation goes by ``turn``
    (nulls first), then role and text.  Null roles and texts count as one blank,
    so such a text is deleted and such a role renamed.  A conversation without
    turns has zeros, no edits and the digest of nothing.  Other columns are
    ignored; empty ``conversations`` give no rows.
    """
    folder = new_folder(turns.sparkSession, "conversation-repair")
    marked = stage(mark_faults(turns), folder, "turns")
    plans = stage(plan_repairs(marked), folder, "plans")
    asked = conversations.select(F.col("conv_id").cast("long")).distinct()
    found = asked.join(plans, "conv_id", "left").join(repaired_digests(marked, plans), "conv_id", "left")
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    return found.na.fill({**counts, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
