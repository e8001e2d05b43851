"""Global orders (time across assets, assets by size) with exact 1-based positions.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Here the order is a range-partitioned sort: Spark samples the sort keys,
cuts them into ranges and sorts each range in its own task.  The remaining
columns follow ``datetime`` in the sort key, so a single busy timestamp is still
spread over several ranges, and rows with equal ``datetime`` take their places
in one repeatable order (nulls first, NaN last); identical rows are
interchangeable.  Positions are then the running count
of the earlier ranges (one small row per range) plus the place inside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.lineage import materialize

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def sort_by_time(df: DataFrame) -> DataFrame:
    """All rows in one ascending order of ``datetime``; ties in any order."""
    return df.orderBy("datetime")


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name`` = each row's 1-based place in the order of the ``order`` columns.

    ``order`` takes column names or sort expressions (``F.desc(...)``); the
    positions run 1..n without gaps.  Rows equal on every sort key get
    adjacent places in some order.
    """
    columns = df.columns
    ranged = (
        df.orderBy(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )
    # The ranges must be read back exactly as counted, so they are materialised.
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window and the broadcast below stay small
    # whatever the data size.
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .select(*columns, (F.col("_offset") + F.col("_local") + 1).alias(name))
    )


def number_by_time(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add ``name`` = each row's 1-based place in the ascending order of ``datetime``.

    Positions run 1..n without gaps; a smaller position never has a later
    ``datetime``.
    """
    ties = [c for c in df.columns if c != "datetime"]
    return number_rows(df, ["datetime", *ties], name)
