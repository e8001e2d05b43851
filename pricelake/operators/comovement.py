"""Pairs of assets whose prices move together from day to day.

Comparing every asset with every other grows with the square of their number.
Here each asset's daily changes are projected on random directions, and the signs
of a few projections form a key.  Assets that move together share most signs, so
with many such keys they share at least one, and only assets that share one are
compared, exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from pricelake.operators.volatility import relative_change

KEYS, SIGNS = 96, 12
SEED = 17


def daily_changes(ticks: DataFrame) -> DataFrame:
    """``assetCode, date, change``: each day's close divided by that of the asset's previous day with trades, minus 1.

    The close is the price of the day's latest trade, the highest if several share
    its time.  There is no row for an asset's first day or after a close of 0.
    Ticks without an asset code or with a NaN price are left out.
    """
    priced = ticks.where("assetCode IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    closes = priced.groupBy("assetCode", F.to_date("datetime").alias("date")).agg(F.max(F.struct("datetime", "price"))["price"].alias("close"))
    previous = F.lag("close").over(Window.partitionBy("assetCode").orderBy("date"))
    return closes.select("assetCode", "date", relative_change(F.col("close"), previous).alias("change")).where("change IS NOT NULL")


def _sign_keys(seed: int):
    @F.pandas_udf("array<long>")
    def keys(days: pd.Series, changes: pd.Series) -> pd.Series:
        directions = {}

        def key(own_days, own_changes):
            for day in own_days:
                if day not in directions:
                    directions[day] = np.random.default_rng([seed, day]).standard_normal(KEYS * SIGNS)
            moves = np.where(np.isfinite(own_changes), own_changes, 0.0)
            signs = (moves - moves.mean()) @ np.stack([directions[day] for day in own_days]) > 0
            return signs.reshape(KEYS, SIGNS) @ (1 << np.arange(SIGNS))

        return pd.Series([key(*row) for row in zip(days, changes)])

    return keys


@F.pandas_udf(StructType().add("days", LongType()).add("correlation", DoubleType()))
def _correlation(days_a: pd.Series, changes_a: pd.Series, days_b: pd.Series, changes_b: pd.Series) -> pd.DataFrame:
    rows = []
    for own, x, other, y in zip(days_a, changes_a, days_b, changes_b):
        common, in_a, in_b = np.intersect1d(own, other, assume_unique=True, return_indices=True)
        with np.errstate(all="ignore"):
            x, y = x[in_a] - x[in_a].mean(), y[in_b] - y[in_b].mean()
            found = (x @ y) / np.sqrt((x @ x) * (y @ y))
        rows.append((len(common), min(found, 1.0) if np.isfinite(found) else None))
    return pd.DataFrame(rows, columns=["days", "correlation"])


def moving_together(ticks: DataFrame, least: float = 0.9, least_days: int = 20, seed: int = SEED) -> DataFrame:
    """``asset_a, asset_b, days, correlation`` of pairs whose daily changes correlate by ``least`` or more.

    ``days`` is the number of dates on which both have a change, at least
    ``least_days``; ``asset_a`` comes first in code point order.  Every pair returned
    is exact.  A pair is missed if its assets share none of the keys: at a
    correlation of 0.9 over the same days, less than one in a thousand; more
    if the two have few of their days in common.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    # A row per day, so an asset's list stays small however much it trades.
    course = F.sort_array(F.collect_list(F.struct(day.alias("day"), "change")))
    courses = daily_changes(ticks).groupBy("assetCode").agg(course.alias("course")).where(F.size("course") >= least_days)
    assets = courses.select("assetCode", F.col("course.day").alias("days"), F.col("course.change").alias("changes"))
    keyed = assets.withColumn("keys", _sign_keys(seed)("days", "changes")).select("assetCode", "keys", F.posexplode("keys").alias("place", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    # A pair that shares several keys counts at the first of them only.
    first_shared = F.array_position(F.zip_with("a.keys", "b.keys", lambda x, y: x == y), True) == F.col("a.place") + 1
    met = F.expr("a.place = b.place AND a.key = b.key AND a.assetCode < b.assetCode") & first_shared
    pairs = a.join(b, met).select(F.col("a.assetCode").alias("asset_a"), F.col("b.assetCode").alias("asset_b"))
    sides = [assets.select(F.col("assetCode").alias(f"asset_{x}"), F.col("days").alias(f"days_{x}"), F.col("changes").alias(f"changes_{x}")) for x in "ab"]
    compared = pairs.join(sides[0], "asset_a").join(sides[1], "asset_b")
    found = compared.select("asset_a", "asset_b", _correlation("days_a", "changes_a", "days_b", "changes_b").alias("found"))
    return found.select("asset_a", "asset_b", "found.*").where((F.col("days") >= least_days) & (F.col("correlation") >= least))
