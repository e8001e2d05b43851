"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import stage


def _to_lowest(edges: DataFrame, keep_only_above: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the lowest of them all."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    moved = edges.join(lowest, "node")
    moved = moved.where("other > node") if keep_only_above else moved
    moved = moved.select(F.col("other").alias("node"), F.col("low").alias("other"))
    own = lowest.select("node", F.col("low").alias("other"))
    return moved.union(own).where("node != other").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node, other``), ``component`` being its lowest member.

    Alternates two steps until nothing changes: each node passes its lowest
    neighbour to its higher neighbours, then to its lower ones.  Work tables go
    to ``folder``.  Nodes are never gathered: minima are pre-aggregated and a
    node with very many links is joined, not grouped.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
    edges = stage(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other").distinct(), folder, "links-0")
    before, step = None, 0
    while (now := state(edges)) != before:
        before, step = now, step + 1
        both_ways = edges.union(edges.select("other", "node"))
        edges = stage(_to_lowest(_to_lowest(both_ways, keep_only_above=True), keep_only_above=False), folder, f"links-{step}")
    lowest = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(lowest)
