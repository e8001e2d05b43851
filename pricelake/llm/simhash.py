"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from pricelake.llm.components import connected_components
from pricelake.llm.staging import new_folder, stage


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the shingles of ``text``, words lower-cased in A-Z; 0 without words.

    A bit is set if over half of the shingle hashes, repeats included, set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds memory for very long texts
        ones += np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` as a column of signed longs."""

    @pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``node, other``) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Each fingerprint emits every variant within half that distance.  Two
    fingerprints within the full distance share a variant, and those that share
    one are within the full distance, so linking each to the lowest of its
    variant loses no connection; a variant is shared by a bounded number.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that both sides go half the way")
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = F.array([F.lit(mask - (mask >> 63 << 64)) for mask in masks])
    # Fingerprints weigh little and each makes many rows: spread them by number, not by size.
    spread = fingerprints.repartition(4 * fingerprints.sparkSession.sparkContext.defaultParallelism, "fingerprint")
    variants = spread.select(F.col("fingerprint").alias("node"), F.explode(F.transform(signed, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("variant"))
    shared = variants.groupBy("variant").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    pairs = shared.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).where("node != other").distinct()
    return pairs.where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) and ``component_id`` for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.

    Null and word-less texts have fingerprint 0 and are linked like others.
    Rows that repeat a ``doc_id`` keep a row each.  A null ``doc_id`` never
    names a group unless the group has no other id.  Other columns are ignored;
    an empty table gives no rows.
    """
    folder = new_folder(documents.sparkSession, "near-duplicates")
    marked = stage(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), folder, "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    member = connected_components(near_links(distinct, max_bits), folder).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group_of = grouped.join(first, "component").select("fingerprint", "component_id")
    return marked.join(group_of, "fingerprint").select("doc_id", "fingerprint", "component_id")
