"""How strongly prices vary from candle to candle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.series import SERIES_ORDER, drop_incomplete_rows, hour_bucket


def relative_change(value: Column, previous: Column) -> Column:
    """``value / previous - 1``; null without a previous value or after one of 0."""
    return value / F.nullif(previous, F.lit(0.0)) - 1


def volatility_in_range(candles: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``assetCode, changes, volatility`` of every asset with a candle from ``start`` up to, not including, ``end``.

    A change is a close divided by the close of the asset's previous candle in the
    range, minus 1; there is none after a close of 0.  Changes cross nights and
    gaps.  ``volatility`` is their sample standard deviation, null for fewer than
    two.  Candles with a null or NaN are left out.

    Changes within an hour are found hour by hour and those between hours from
    one row per asset-hour, so no task sorts an asset's whole history.
    """
    counted = drop_incomplete_rows(candles).where((F.col("datetime") >= F.lit(start).cast("timestamp_ntz")) & (F.col("datetime") < F.lit(end).cast("timestamp_ntz")))
    hourly = counted.withColumn("hour", hour_bucket())
    within = Window.partitionBy("assetCode", "hour").orderBy(*SERIES_ORDER)
    inner = hourly.select("assetCode", relative_change(F.col("close"), F.lag("close").over(within)).alias("change"))
    candle = F.struct(*SERIES_ORDER)
    edges = hourly.groupBy("assetCode", "hour").agg(F.min(candle)["close"].alias("first"), F.max(candle)["close"].alias("last"))
    between = Window.partitionBy("assetCode").orderBy("hour")
    outer = edges.select("assetCode", relative_change(F.col("first"), F.lag("last").over(between)).alias("change"))
    return inner.unionByName(outer).groupBy("assetCode").agg(F.count("change").alias("changes"), F.stddev_samp("change").alias("volatility"))
