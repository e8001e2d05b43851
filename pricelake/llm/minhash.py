"""Near-duplicate groups by word-shingle sets: MinHash bands propose pairs, the full sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelake.llm.components import connected_components
from pricelake.llm.staging import new_folder, stage

BANDS, BAND_ROWS = 32, 4  # a pair at similarity 0.8 shares no band once in 20 million
MINIMA = BANDS * BAND_ROWS

MARKS = "doc_id long, set_id binary, n_shingles long, bands array<long>, signature binary, text string"
LINKS = "node binary, other binary"


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of the universal hash functions ``x -> (a * x + b) mod 2**32``."""
    drawn = np.random.default_rng(1).integers(0, 1 << 32, (2, MINIMA, 1), np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


@cache
def _room() -> np.ndarray:
    """Reused for the values of one block of shingles, which so stay in the processor's cache."""
    return np.empty((MINIMA, 1024), np.uint32)


def _spread(values: np.ndarray) -> np.ndarray:
    """Let every bit count for all lower ones."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[str | None], shingle_words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles, words lower-cased in A-Z; a shorter text is one shingle.

    Every distinct word is hashed once; shingles are hashed from their words' hashes.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    words, first = [word for some in split for word in some], {}
    place = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    hashes = np.empty(len(words), np.uint64)
    hashes[list(first.values())] = np.fromiter(map(xxh64_intdigest, first, repeat(7)), np.uint64, len(first))
    hashes, sets, start = hashes[place], [], 0
    for some in split:
        own = hashes[start : start + len(some)]
        start += len(some)
        size = min(shingle_words, len(some))
        shingles = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            shingles = _spread(shingles ^ own[i : i + len(shingles)])
        sets.append(np.unique(shingles))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set."""
    (factors, summands), room = _functions(), _room()
    lowest, points = np.full(MINIMA, 0xFFFFFFFF, np.uint32), shingles.astype(np.uint32)
    for start in range(0, len(points), room.shape[1]):
        some = points[start : start + room.shape[1]]
        values = room[:, : len(some)]
        np.multiply(factors, some, out=values)
        np.add(values, summands, out=values)
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """A key per band from its number and its minima, for every row of minima."""
    bands = lowest.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND_ROWS):
        keys = _spread(keys ^ bands[:, :, row])
    return keys


def _mark(shingle_words: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 250):
                batch = whole.slice(start, 250)
                sets = shingle_sets(batch.column("text").to_pylist(), shingle_words)
                lowest = np.array([minima(x) for x in sets])
                names = pa.array([hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets], pa.binary())
                bands = pa.ListArray.from_arrays(np.arange(0, (len(sets) + 1) * BANDS, BANDS, np.int32), band_keys(lowest).view(np.int64).ravel())
                signatures = pa.array([x.tobytes() for x in lowest.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(map(len, sets), pa.int64()), bands, signatures, batch.column("text")], names=["doc_id", "set_id", "n_shingles", "bands", "signature", "text"])

    return mark


def _both(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    for whole in batches:
        for start in range(0, len(whole), 250):
            batch = whole.slice(start, 250)
            yield batch.select(["node", "other"]), batch.column(f"node_{column}").to_pylist(), batch.column(f"other_{column}").to_pylist()


def _likely(percent: int):
    share = percent / 100
    least = MINIMA * share - 6 * (MINIMA * share * (1 - share)) ** 0.5  # six standard deviations under what is expected

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, one, two in _both(batches, "signature"):
            agreeing = np.frombuffer(b"".join(one), np.uint8) == np.frombuffer(b"".join(two), np.uint8)
            yield pairs.filter(pa.array(agreeing.reshape(-1, MINIMA).sum(axis=1) >= least))

    return likely


def _similar(percent: int, shingle_words: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, one, two in _both(batches, "text"):
            texts = list(dict.fromkeys(one + two))
            sets = dict(zip(texts, shingle_sets(texts, shingle_words), strict=True))
            shared = [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(one, two, strict=True)]
            yield pairs.filter(pa.array([100 * n >= percent * (len(sets[a]) + len(sets[b]) - n) for n, a, b in zip(shared, one, two, strict=True)], pa.bool_()))

    return similar


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add size and ``column`` of both sets of every pair."""
    for side in ("node", "other"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"{side}_size"), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs (``node, other``) whose full shingle sets share at least ``percent`` of their union.

    Sizes and signatures sort out most others before any text is moved.
    """
    fitting = 100 * F.least("node_size", "other_size") >= percent * F.greatest("node_size", "other_size")
    likely = _with_both(pairs, sets, "signature").where(fitting).mapInArrow(_likely(percent), LINKS)
    return _with_both(likely, sets, "text").mapInArrow(_similar(percent, shingle_words), LINKS)


def _ordered(one: str, two: str) -> list:
    return [F.least(one, two).alias("node"), F.greatest(one, two).alias("other")]


def linked_groups(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """``node, component`` of all sets that are linked to another one.

    ``shared`` has a row per band key and set (``band, node, size``), ``size``
    being the number of sets with that key; ``confirm`` keeps the pairs that are
    links.  A large group of near copies shares its keys, so pairs within a
    bucket are not all tried.
    First every member meets the bucket's lead, the set that meets most others
    over all bands: in practice the text the others were made from.  Then only
    members outside the lead's component are tried, against members of other
    components, some per bucket and ever more per round.  A member that met all
    others leaves its bucket; a bucket is done when no two members are in
    different components.  So every pair that shares a bucket is either tried or
    already connected.
    """
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = stage(shared.select("band", "node").join(met, "node"), folder, "ranked")
    leads = ranked.groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("lead"))
    members = stage(ranked.join(leads, "band").where("node != lead"), folder, "members-0")
    pairs, links, step, width = members.select(*_ordered("node", "lead")).distinct(), None, 0, 16
    while True:
        found = stage(confirm(pairs), folder, f"links-{step}")
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = connected_components(links, f"{folder}/groups-{step}")
        own = groups.select("node", "component")
        of_lead = groups.select(F.col("node").alias("lead"), F.col("component").alias("lead_component"))
        placed = members.select("band", "node", "met", "lead").join(own, "node", "left").join(of_lead, "lead", "left")
        placed = placed.withColumns({"component": F.coalesce("component", "node"), "outside": F.coalesce("component", "node") != F.coalesce("lead_component", "lead")})
        step += 1
        place = F.row_number().over(Window.partitionBy("band", "outside").orderBy(F.desc("met"), "node"))
        placed = stage(placed.withColumn("tried", F.col("outside") & (place <= width)).drop("lead_component", "outside"), folder, f"members-{step}")
        tried = placed.where("tried").select("band", F.col("node").alias("one"), F.col("component").alias("one_component"))
        pairs = stage(tried.join(placed, "band").where("one_component != component").select(*_ordered("one", "node")).distinct(), folder, f"pairs-{step}")
        if pairs.isEmpty():
            return groups
        members, width = placed.where("NOT tried"), 16 * width


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked if their sets of distinct shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` tells whether it is the row's own.
    Links are confirmed on the full sets.  A pair is proposed if it agrees in
    one of 32 bands of 4 minima each.  Texts with equal sets are one node
    throughout, so exact copies cost no pairs.

    Null and word-less texts have no shingles and are linked with nothing.  Rows
    that repeat a ``doc_id`` keep a row each.  A null ``doc_id`` names a group
    only if the group has no other id.  Other columns are ignored; an empty
    table gives no rows.
    """
    folder = new_folder(documents.sparkSession, "similar-documents")
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = stage(source.mapInArrow(_mark(shingle_words), MARKS), folder, "marks")
    distinct = stage(marked.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), folder, "distinct")
    buckets = distinct.select(F.explode("bands").alias("band"), F.col("set_id").alias("node"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage(buckets.join(sizes, "band"), folder, "buckets")
    busy = stage(shared.select(F.col("node").alias("set_id")).distinct(), folder, "busy")
    sets = marked.join(busy, "set_id", "left_semi").groupBy(F.col("set_id").alias("node")).agg(*(F.first(x).alias(x) for x in ("n_shingles", "signature", "text")))
    sets = stage(sets, folder, "sets")
    groups = linked_groups(shared, lambda pairs: confirmed(pairs, sets, percent, shingle_words), folder)
    member = distinct.select("set_id", "first_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group_of = member.join(first, "component").select("set_id", "component_id")
    found = marked.select("doc_id", "n_shingles", "set_id").join(group_of, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
