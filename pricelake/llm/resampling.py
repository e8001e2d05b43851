"""Draw documents that resemble a target corpus, by importance weights of hashed word n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import new_folder, stage
from pricelake.operators.ordering import number_rows

BUCKETS = 10_000
LONGEST_RUN = 3
#: A-Z to lower case; bytes that are no letter, digit or part of a non-ASCII character to a blank.
WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())
NO_FEATURE = 0xFFFF
BLOCK_WORDS = 1 << 16
MATRIX_WIDTH = 512


def _crc_steps() -> np.ndarray:
    """What each byte adds to a CRC-32 (reflected polynomial)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


CRC_STEPS = _crc_steps()


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of many slices of ``data`` (bytes).

    Slices of equal length form a matrix, whose checksums all advance by one
    byte per step.  The few slices too long for a matrix are summed alone.
    """
    sums = np.empty(len(starts), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[by_length], return_index=True)
    for size, members in zip(sizes, np.split(by_length, first[1:]), strict=False):
        if size > MATRIX_WIDTH:
            sums[members] = [zlib.crc32(data[start : start + size]) for start in starts[members]]
            continue
        matrix = data[np.arange(size)[:, None] + starts[members]]
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_STEPS[(crc ^ column).astype(np.uint8)] ^ (crc >> np.uint32(8))
        sums[members] = ~crc
    return sums


def run_buckets(words: list[bytes], text_of: np.ndarray) -> np.ndarray:
    """The bucket of every run of 1 to 3 words, one row per first word; ``NO_FEATURE`` where a run leaves its text.

    Only distinct runs are hashed.
    """
    data = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    grid = np.full((len(words), LONGEST_RUN), NO_FEATURE, np.uint16)
    seen: dict[bytes, int] = {}
    word = np.fromiter(map(seen.setdefault, words, range(len(words))), np.int64, len(words))
    run = word
    for size in range(1, min(LONGEST_RUN, len(words)) + 1):
        count = len(words) - size + 1
        if size > 1:
            run = run[:count] * len(words) + word[size - 1 :]
        run, distinct = pd.factorize(run)
        first = np.empty(len(distinct), np.int64)
        first[run[::-1]] = np.arange(count)[::-1]
        last = first + size - 1
        buckets = (crc32_of_slices(data, starts[first], starts[last] + lengths[last] - starts[first]) % BUCKETS).astype(np.uint16)
        grid[:count, size - 1] = np.where(text_of[:count] == text_of[size - 1 :], buckets[run], NO_FEATURE)
    return grid


def text_buckets(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words, and the bucket of every feature, of each text."""
    split = [(text or "").encode().translate(WORD_BYTES).split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words, text_of = [word for some in split for word in some], np.repeat(np.arange(len(split)), counts)
    grids = [np.empty((0, LONGEST_RUN), np.uint16)]
    for start in range(0, len(words), BLOCK_WORDS):  # runs may reach into the next block
        end = start + BLOCK_WORDS + LONGEST_RUN - 1
        grids.append(run_buckets(words[start:end], text_of[start:end])[:BLOCK_WORDS])
    grid = np.concatenate(grids)
    return counts, [rows[rows != NO_FEATURE] for rows in np.split(grid, np.cumsum(counts)[:-1])]


def _hash_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, at = iter(batch.column("text")), 0
        while some := [text.as_py() for text in islice(texts, 200)]:
            n_words, buckets = text_buckets(some)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(some)), pa.array(n_words), pa.array(map(len, buckets), pa.int64()), pa.array([x.tobytes() for x in buckets], pa.binary())], names=["doc_id", "n_words", "n_features", "buckets"])
            at += len(some)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets in batch.column("buckets"):
            counts += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def hashed_features(texts: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``buckets`` (16-bit integers, one per feature) of every whole text.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z.  Features are all runs of 1 to 3 words of a text, repeats included.
    """
    source = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(_hash_features, "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket: one number per bucket reaches the driver."""
    sums = features.select("buckets").mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target than in the corpus, one count added to each."""
    likelier = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(buckets.as_py(), np.uint16)].sum()) for buckets in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "n_words", "n_features")), pa.array(weights, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` so that they resemble the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``documents``.  ``weight`` is the log of how much likelier the text is under
    the target's feature counts than under the corpus's.  ``score`` adds a
    Gumbel noise that follows from ``seed`` and ``doc_id``, so that taking the
    highest scores draws without replacement in proportion to the weights.
    ``rank`` numbers the drawn rows from the highest score on (ties to the
    smaller ``doc_id``) and is null for the others.

    Null texts have no features and weight 0.  Rows that repeat a ``doc_id`` are
    rows of their own with the same noise; rows without one share theirs.  An
    empty target weighs all features by their rarity; an empty table gives no
    rows.  Other columns are ignored.
    """
    folder = new_folder(documents.sparkSession, "resampling")
    features = stage(hashed_features(documents), folder, "features")
    wanted = bucket_counts(hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text")))
    gains = bucket_gains(bucket_counts(features), wanted)
    weighed = features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(place)))
    scored = stage(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("long_enough")), folder, "scores")
    drawn = percent * scored.where("long_enough").count() // 100
    placed = number_rows(scored, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
