"""Per-asset series windows: previous/next-bar differences and the diff frame.

Each asset's candles form one series (rows with a null ``assetCode`` form one
series of their own), ordered by ``datetime`` and then by the five values, so
NaN sorts above every number and rows still tied are identical.  Offsets count
rows, not time: they cross nights, gaps and mixed bar periods.

Scale: a plain ``Window.partitionBy("assetCode")`` would sort an asset's whole
history in one task, and one busy asset can hold a large share of all rows.
Instead the window runs per asset *and hour*, and each hour is given a halo
of two rows: the last row of the asset's previous non-empty hour and the first
row of its next one.  Those edge rows come from a small aggregate (one row per
asset-hour), so the data is shuffled once, in pieces bounded by what an asset
can trade in an hour, and the result equals the whole-series window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("open", "high", "low", "close", "vol")
SERIES_ORDER = ("datetime", *VALUES)

DIFF_COLUMNS = tuple(c + "_diff" for c in VALUES)
FUT_DIFF_COLUMNS = tuple(c + "_fut_diff" for c in VALUES)
DIFF_FRAME_COLUMNS = (
    "datetime", "assetCode", "date",
    *[name for c in VALUES for name in (c + "_diff", c + "_fut_diff")],
)


def hour_bucket() -> Column:
    """Hours since 1970-01-01 on the zone-less wall clock; rises with datetime."""
    day = F.datediff(F.to_date("datetime"), F.lit("1970-01-01").cast("date"))
    return day.cast("long") * 24 + F.hour("datetime")


def with_neighbour_diffs(candles: DataFrame, lag: bool = True, lead: bool = True) -> DataFrame:
    """Add ``<c>_diff`` (this minus previous row) and/or ``<c>_fut_diff`` (next minus this).

    ``candles`` has ``assetCode, datetime, date`` and the five values.  The
    first row of a series gets null ``_diff`` columns and the last row null
    ``_fut_diff`` columns; NaN propagates.
    """
    row = F.struct(*SERIES_ORDER)
    rows = candles.select(
        "assetCode", *SERIES_ORDER, "date",
        hour_bucket().alias("_bucket"), F.lit(0).alias("_halo"),
    )
    # One row per asset-hour: its first and last bar (a struct compares field by
    # field, in series order), then each hour's neighbours' edge bars.
    by_hour = Window.partitionBy("assetCode").orderBy("_bucket")
    sides = []
    if lag:
        sides.append(F.struct(F.lit(-1).alias("tag"), F.col("_prev").alias("bar")))
    if lead:
        sides.append(F.struct(F.lit(1).alias("tag"), F.col("_next").alias("bar")))
    halo = (
        candles.groupBy("assetCode", hour_bucket().alias("_bucket"))
        .agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
        .select(
            "assetCode", "_bucket",
            F.lag("_last").over(by_hour).alias("_prev"),
            F.lead("_first").over(by_hour).alias("_next"),
        )
        .select("assetCode", "_bucket", F.explode(F.array(*sides)).alias("_side"))
        .where(F.col("_side.bar").isNotNull())
        .select(
            "assetCode", *[F.col(f"_side.bar.{c}").alias(c) for c in SERIES_ORDER],
            F.lit(None).cast("date").alias("date"), "_bucket", F.col("_side.tag").alias("_halo"),
        )
    )
    framed = rows.unionByName(halo)

    w = Window.partitionBy("assetCode", "_bucket").orderBy(*SERIES_ORDER)
    extra = []
    if lag:
        extra += [(F.col(c) - F.lag(c, 1).over(w)).alias(c + "_diff") for c in VALUES]
    if lead:
        extra += [(F.lead(c, 1).over(w) - F.col(c)).alias(c + "_fut_diff") for c in VALUES]
    return (
        framed.select("assetCode", *SERIES_ORDER, "date", "_halo", *extra)
        .where(F.col("_halo") == 0)
        .drop("_halo")
    )


def lag_diff(candles: DataFrame) -> DataFrame:
    """Each candle with the change of every value from the previous bar of its asset."""
    out = with_neighbour_diffs(candles, lag=True, lead=False)
    return out.select("assetCode", "datetime", "date", *VALUES, *DIFF_COLUMNS)


def lead_diff(candles: DataFrame) -> DataFrame:
    """Each candle with the change of every value to the next bar of its asset."""
    out = with_neighbour_diffs(candles, lag=False, lead=True)
    return out.select("assetCode", "datetime", "date", *VALUES, *FUT_DIFF_COLUMNS)


def latest_diffs(candles: DataFrame) -> DataFrame:
    """The last row of every asset's series with its five ``_diff`` columns.

    The diffs of a series of one row are null.  Rows with a null ``assetCode``
    are left out.  Spark keeps only two rows per asset and task before the
    shuffle, so a busy asset costs no more than any other.
    """
    latest_first = Window.partitionBy("assetCode").orderBy(*(F.desc(c) for c in SERIES_ORDER))
    row = F.struct(*SERIES_ORDER)
    ends = (
        candles.where(F.col("assetCode").isNotNull())
        .select("assetCode", row.alias("bar"), F.row_number().over(latest_first).alias("place"))
        .where(F.col("place") <= 2)
        .groupBy("assetCode")
        .agg(F.max(F.when(F.col("place") == 1, F.col("bar"))).alias("last"), F.max(F.when(F.col("place") == 2, F.col("bar"))).alias("previous"))
    )
    diffs = [(F.col(f"last.{c}") - F.col(f"previous.{c}")).alias(c + "_diff") for c in VALUES]
    return ends.select("assetCode", "last.*", *diffs)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any double; infinity stays."""
    return df.na.drop(how="any")


def diff_frame(candles: DataFrame) -> DataFrame:
    """The diff frame: per bar, the change from the previous and to the next bar.

    Raw values are dropped and rows with a null or NaN among the 13 output
    columns go, so an asset with m clean bars keeps max(m - 2, 0) rows and
    rows with a null ``assetCode`` never appear.  Repeats are kept.
    """
    # A null-code series can never keep a row, so it is not windowed at all
    # (on a view, that skips its partition).
    coded = candles.where(F.col("assetCode").isNotNull())
    both = with_neighbour_diffs(coded, lag=True, lead=True)
    return drop_incomplete_rows(both.select(*DIFF_FRAME_COLUMNS))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows of ``df`` (zero when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))
