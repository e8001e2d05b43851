"""Removal of word sequences that repeat anywhere in a corpus, found by recompression.

Recompression names runs and pairs of neighbouring words, then runs and pairs of
those names, and so on.  Whether two neighbours merge depends on their content
alone, so equal passages get equal names except near their ends, wherever they
stand.  Names are content hashes, which makes them global without a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from pricelake.llm.staging import discard, new_folder, stage
from pricelake.llm.workers import releasing_memory

LEVELS = 3
FLUSH_ROWS = 1_000_000
NO_ID = -(2**63)
REPEAT, CHECK, UNSURE, MANY = range(4)
PARTS = "name long, content long, id long, version int, start int, windows int, state int"
PART_SCHEMA = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("windows", pa.int32()), ("state", pa.int32())])


class WordHashes(dict):
    """64-bit hash per word, kept as words recur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


class RangeHash:
    """Hashes of any range of a word sequence, from one running sum."""

    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, words: np.ndarray, base: int):
        up, down = self.powers.get(base, ((), ()))
        if len(up) <= len(words):
            size = 2 * len(words) + 1024
            up, down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(size, x, np.uint64))) for x in (base, pow(base, -1, 1 << 64)))
            self.powers[base] = up, down
        self.sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64))
        self.down = down

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def range_hashes(text: str | None) -> tuple[int, RangeHash, RangeHash]:
    """Number of words, and two independent hashes of their ranges."""
    words = (text or "").encode().split()
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    return len(words), RangeHash(hashes, 0x9E3779B97F4A7C15), RangeHash(hashes, 0xD1342543DE82EF95)


def recompress(count: int, name: RangeHash) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level the symbols, and where the surroundings that fix each of them start and end.

    Symbols lie between neighbouring ``edges``.  An edge goes when its two
    symbols are equal (a run) or fall on the left and the right side of a split
    of all names (a pair).  An edge that stays depends on the text from
    ``first`` to ``last``, so wherever that text recurs, so does the edge.
    """
    edges = first = last = np.arange(count + 1)
    symbols = name(edges[:-1], edges[1:])
    for level in range(LEVELS):
        left = (symbols * np.uint64(0xBF58476D1CE4E5B9 + 2 * level)) >> np.uint64(63) == 1
        stays = np.ones(len(edges), bool)
        stays[1:-1] = ~((symbols[:-1] == symbols[1:]) | (left[:-1] & ~left[1:]))
        # The ends of the document depend on what lies outside it.
        first, last = np.append(-1, first[:-1])[stays], np.append(last[1:], count + 1)[stays]
        edges = edges[stays]
        symbols = name(edges[:-1], edges[1:])
        yield symbols, first[:-1], last[1:]


def lowest_in_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the lowest of ``values[start:end]`` is, the first one of equals, for many ranges that are not empty."""
    ranked = (values >> np.uint64(32) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    power = np.frexp(end - start)[1] - 1  # each range is two overlapping ones of a power of two
    found = np.empty(len(start), np.uint64)
    for level in range(power.max(initial=-1) + 1):
        if level:
            half = 1 << (level - 1)
            ranked = np.minimum(ranked[:-half], ranked[half:])
        now = power == level
        found[now] = np.minimum(ranked[start[now]], ranked[end[now] - (1 << level)])
    return (found & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Parts(NamedTuple):
    """Stretches of consecutive windows that share a name."""

    name: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def named_parts(text: str | None, window: int) -> Parts | None:
    """Name every window of ``window`` words by one symbol whose surroundings it holds.

    That is the symbol of the highest level, and of those the one with the
    lowest hash, which neighbouring windows tend to share.  Equal windows hold
    equal symbols, so they get equal names.  A window without such a symbol
    (long runs) is named whole.  None for short texts.
    """
    count, name, content = range_hashes(text)
    if count < window:
        return None
    starts = np.arange(count - window + 1)
    begin, end = starts.copy(), starts + window
    for symbols, first, last in recompress(count, name):
        low, high = np.searchsorted(first, starts), np.searchsorted(last, starts + window, "right")
        held = np.flatnonzero(low < high)
        best = lowest_in_ranges(symbols * np.uint64(0x94D049BB133111EB), low[held], high[held])
        begin[held], end[held] = first[best], last[best]
    new = np.flatnonzero(np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])))
    stop = np.append(new[1:], len(starts))
    return Parts(name(begin[new], end[new]), content(new, stop - 1 + window), new, stop - new)


def _settle(rows: list[np.ndarray], whole: bool) -> pa.RecordBatch:
    """What one task can tell of its own rows (columns of ``PARTS`` but the last), before any shuffle.

    Later copies of a part are repeats.  Parts that share a name but differ in
    content are checked window by window; one row tells the other tasks so.
    Thus a task sends at most one row per name, however common the text.
    ``whole``: the rows are single windows, so equal content decides.
    """
    name, content, doc, version, start, windows = rows
    order = np.lexsort((start, version, doc, content, name))
    new_name = np.append(True, np.diff(name[order]) != 0)[: len(order)]
    new_part = new_name | np.append(True, np.diff(content[order]) != 0)[: len(order)]
    leader = order[np.flatnonzero(new_part)][np.cumsum(new_part) - 1]
    same_place = (doc[order] == doc[leader]) & (version[order] == version[leader]) & (start[order] == start[leader])
    group = np.cumsum(new_name) - 1
    many = np.bincount(group, new_part)[group] > 1 if not whole and len(order) else np.zeros(len(order), bool)
    state = np.empty(len(order), np.int64)
    state[order] = np.where(~same_place, REPEAT, np.where(many, CHECK, UNSURE))
    told = name[order][new_name & many]
    # A document that is there twice doesn't repeat itself: only its first copy is told.
    first_copy = np.ones(len(order), bool)
    first_copy[order] = new_part | ~same_place
    name, content, doc, version, start, windows, state = (x[first_copy] for x in (name, content, doc, version, start, windows, state))
    # Neighbouring stretches of one document with one outcome become one row.
    joins = np.zeros(len(state), bool)
    joins[1:] = (state[1:] == state[:-1]) & (state[1:] != UNSURE) & (doc[1:] == doc[:-1]) & (version[1:] == version[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    heads = np.flatnonzero(~joins)
    windows = np.add.reduceat(windows, heads) if len(heads) else windows
    unsure = state[heads] == UNSURE
    columns = [np.where(unsure, name[heads], 0), np.where(unsure, content[heads], 0), doc[heads], version[heads], start[heads], windows, state[heads]]
    tell = [told, *np.zeros((5, len(told)), np.int64), np.full(len(told), MANY)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(pair), field.type) for pair, field in zip(zip(columns, tell, strict=True), PART_SCHEMA, strict=True)], schema=PART_SCHEMA)


def _settled(found: Iterator[tuple[int, int, Parts]], whole: bool = False) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for doc, version, parts in found:
        rows.append([parts.name.view(np.int64), parts.content.view(np.int64), np.full(len(parts.start), doc), np.full(len(parts.start), version), parts.start, parts.windows])
        size += len(parts.start)
        if size >= FLUSH_ROWS:
            yield _settle([np.concatenate(x) for x in zip(*rows, strict=True)], whole)
            rows, size = [], 0
    if rows:
        yield _settle([np.concatenate(x) for x in zip(*rows, strict=True)], whole)


def _name_documents(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = ((doc.as_py(), version.as_py(), named_parts(text.as_py(), window)) for batch in batches for doc, version, text in zip(*batch.columns, strict=True))
        return _settled(x for x in documents if x[2])

    return run


def _hash_windows(window: int):
    def of(text: str | None, stretches: list[dict]) -> Parts:
        _, name, content = range_hashes(text)
        starts = np.unique(np.concatenate([np.arange(x["start"], x["start"] + x["windows"]) for x in stretches]))
        return Parts(name(starts, starts + window), content(starts, starts + window), starts, np.ones_like(starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _settled(((doc.as_py(), version.as_py(), of(text.as_py(), stretches.as_py())) for batch in batches for doc, version, text, stretches in zip(*batch.columns, strict=True)), whole=True)

    return run


def _compare(parts: DataFrame) -> DataFrame:
    """Settle between tasks what no task could tell alone: each row a repeat, to be checked, or dropped as unique."""
    same_name = Window.partitionBy("name")
    position = Window.partitionBy("name", "content", "state").orderBy("id", "version", "start")
    differs = (F.min("content").over(same_name) != F.max("content").over(same_name)) | (F.max("state").over(same_name) == MANY)
    judged = parts.where(F.col("state") >= UNSURE).withColumn("place", F.rank().over(position)).withColumn("differs", differs)
    found = judged.where((F.col("state") == UNSURE) & ((F.col("place") > 1) | F.col("differs")))
    return found.select("id", "version", "start", "windows", F.when(F.col("place") > 1, REPEAT).otherwise(CHECK).alias("state"))


def _by_document(parts: DataFrame, state: int) -> DataFrame:
    return parts.where(F.col("state") == state).groupBy("id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))


def find_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Per row of ``documents`` the stretches of windows whose words also start earlier in the corpus.

    Returns ``text``, ``document`` (a struct of all other columns) and
    ``repeats``.  A window is ``window`` consecutive words of one text; earlier
    means a smaller ``doc_id``, or an earlier place in the same text.  A stretch
    is ``start`` (word) and ``windows`` (how many follow each other); null if
    there are none.

    Rows with one ``doc_id`` and one text are one document.  Rows with one
    ``doc_id`` and different texts are told apart, in an arbitrary fixed order.
    A null ``doc_id`` comes before all others.  Null and short texts have no
    windows.  An empty table gives no rows.
    """
    rows = documents.select(
        "text",
        F.struct(*(F.col(f"`{name}`") for name in documents.columns if name != "text")).alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(F.coalesce("text", F.lit(""))).alias("version"),
    )
    source = rows.select("id", "version", "text")
    folder = new_folder(documents.sparkSession, "repeats")
    named = stage(source.mapInArrow(releasing_memory(_name_documents(window)), PARTS), folder, "named")
    settled = stage(_compare(named).unionByName(named.where(F.col("state") < UNSURE).select("id", "version", "start", "windows", "state")), folder, "settled")
    discard(documents.sparkSession, folder, "named")
    checked = source.join(_by_document(settled, CHECK), ["id", "version"]).mapInArrow(releasing_memory(_hash_windows(window)), PARTS)
    checked = stage(checked, folder, "checked")
    repeats = settled.unionByName(checked.select(settled.columns)).unionByName(_compare(checked))
    return rows.join(_by_document(repeats, REPEAT).withColumnRenamed("stretches", "repeats"), ["id", "version"], "left").drop("id", "version")


def without_repeats(text: Column, repeats: Column, window: int = 20) -> Column:
    """``struct(n_words long, n_removed long, kept string)``: the words outside all repeated windows, joined by blanks.

    A text that loses nothing still has its white space replaced.
    """

    @pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            yield pd.DataFrame([kept_words(text, stretches, window) for text, stretches in zip(texts, found, strict=True)], columns=["n_words", "n_removed", "kept"])

    return cut(text, repeats)


def kept_words(text: str | None, stretches: list[dict] | None, window: int) -> tuple[int, int, str]:
    words = (text or "").encode().split()
    if stretches is None or not len(stretches):
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    for stretch in stretches:
        change[stretch["start"]] += 1
        change[stretch["start"] + stretch["windows"] - 1 + window] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()
