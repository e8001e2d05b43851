"""Exact search for the highest inner products, with a KD-tree per shard of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.staging import new_folder, stage

TREE = "shard int, ids binary, vectors binary, nodes binary, boxes binary, query_ids binary, queries binary, floors binary"
NO_FLOOR = -(2**63)
HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Tree(NamedTuple):
    """Rows in leaf order; per node its row range and children (-1: leaf), and its tight bounding box."""

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    boxes: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> Tree:
    """Split at the median of the widest dimension until a node has at most ``leaf_rows`` rows."""
    order, nodes, boxes = np.arange(len(ids)), [], []

    def grow(start: int, end: int) -> int:
        rows = vectors[order[start:end]]
        low, high = rows.min(axis=0), rows.max(axis=0)
        me = len(nodes)
        nodes.append([start, end, -1, -1])
        boxes.append((low, high))
        spread = high.astype(float) - low
        if end - start > leaf_rows and spread.max(initial=0) > 0:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, spread.argmax()], middle)]
            nodes[me][2:] = grow(start, start + middle), grow(start + middle, end)
        return me

    grow(0, len(ids))
    return Tree(ids[order], vectors[order], np.array(nodes), np.array(boxes))


def search_tree(tree: Tree, query_id: int, query: np.ndarray, k: int, floor: int = NO_FLOOR) -> list[tuple[int, int]]:
    """The tree's best ``k`` (score, -id) of at least ``floor``, without ``query_id``, best first.

    Nodes are visited by their box's upper bound for the inner product, so the
    search ends at the first node that cannot reach the k-th best score.
    """
    bounds = np.maximum(tree.boxes[:, 0] * query, tree.boxes[:, 1] * query).sum(axis=1)
    queue, best = [(-bounds[0], 0)], []
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < floor:
            break
        start, end, left, right = tree.nodes[node]
        if left >= 0:
            heapq.heappush(queue, (-bounds[left], left))
            heapq.heappush(queue, (-bounds[right], right))
            continue
        scores, ids = tree.vectors[start:end] @ query, tree.ids[start:end]
        found = np.flatnonzero((scores >= floor) & (ids != query_id))
        if len(found) > k:  # ties go to smaller ids
            found = found[np.lexsort((ids[found], -scores[found]))[:k]]
        best = heapq.nlargest(k, best + [(int(scores[i]), -int(ids[i])) for i in found])
        if len(best) == k:
            floor = max(floor, best[-1][0])
    return best


def _shard_tree(leaf_rows: int, k: int):
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy(np.int64)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        tree = build_tree(ids, vectors, leaf_rows)
        asked = rows["is_query"].to_numpy(bool)
        floors = []
        for query_id, query in zip(ids[asked], vectors[asked], strict=True):
            best = search_tree(tree, query_id, query, k)
            floors.append(best[-1][0] if len(best) == k else NO_FLOOR)
        parts = [*tree, ids[asked], vectors[asked], np.array(floors, np.int64)]
        return pd.DataFrame([[key[0], *(part.tobytes() for part in parts)]], columns=[c.split()[0] for c in TREE.split(", ")])

    return build


def _search_pairs(k: int, width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ints = {name: np.frombuffer(batch.column(name)[row].as_buffer(), np.int64) for name in batch.schema.names if name != "shard"}
                tree = Tree(ints["ids"], ints["vectors"].reshape(-1, width), ints["nodes"].reshape(-1, 4), ints["boxes"].reshape(-1, 2, width))
                hits = [
                    (query_id, -negative, score)
                    for query_id, query, floor in zip(ints["query_ids"], ints["queries"].reshape(-1, width), ints["floors"], strict=True)
                    for score, negative in search_tree(tree, query_id, query, k, floor)
                ]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*hits, strict=True)], schema=HITS)

    return search


def scaled_vector(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, as longs; null where the vector is null or has a component that is null or not finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(embedding, number), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192, leaf_rows: int = 128) -> DataFrame:
    """The ``k`` highest integer inner products of each query vector with all other vectors.

    ``vectors``: ``vec_id`` long and ``embedding`` array; other columns are
    ignored.  ``is_query`` selects the queries by ``vec_id``.  Returns
    ``query_id, rank, vec_id, score``; equal scores rank by smaller ``vec_id``.

    Every shard of about ``shard_rows`` vectors gets a tree, in which its own
    queries find a first k-th best score.  All queries then meet all trees, one
    shard's queries at a time, and enter only boxes that can reach that score.

    Rows without an id or with an unusable vector (see ``scaled_vector``) take
    no part.  Rows that repeat an id count once, with the smallest vector.
    Vectors of unequal length are compared as if the shorter ended in zeros.
    An empty table gives no rows.  Scores must fit a long.
    """
    spark = vectors.sparkSession
    usable = (
        vectors.select("vec_id", scaled_vector(F.col("embedding")).alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    folder = new_folder(spark, "vector-search")
    usable = stage(usable, folder, "vectors")
    rows, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, width = max(1, -(-rows // shard_rows)), max(1, width or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    trees = stage(
        usable.select("vec_id", padded.alias("vector"), is_query.alias("is_query"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
        .groupBy("shard").applyInPandas(_shard_tree(leaf_rows, k), TREE),
        folder, "trees",
    )
    asked = trees.select("query_ids", "queries", "floors", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    hits = (
        trees.drop("query_ids", "queries", "floors").join(asked, "shard")
        .mapInArrow(_search_pairs(k, width), "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
