"""Load tick exports whose periods overlap: every trade once, misprinted prices set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.operators.comovement import moving_together
from pricelake.operators.lineage import materialize
from pricelake.operators.parse import TICK_COLUMNS, first_bad_field, typed_columns, with_trade_date
from pricelake.operators.tables import replace_table
from pricelake.plans.batch import write_view
from pricelake.plans.delivered import read_delivered
from pricelake.plans.deliveries import QUARANTINE
from pricelake.sources.vendor import TICKS

CELLS = ("ticker", "date", "time", "last", "vol")


def judge_exports(lines: DataFrame) -> DataFrame:
    """One row per trade: the typed tick columns, ``reason`` and the delivered cells as ``line``.

    ``lines`` has ``file_name`` and the vendor's tick cells.  Equal lines within a
    file are separate trades; equal lines of several files are copies.  So of each
    line as many are kept as the file with the most of them holds, and delivering
    a file again under another name changes nothing.  Lines are counted before
    the shuffle, and a trade in many files costs one row per file.

    ``reason`` is the first malformed cell, in which case the typed columns are
    null, or ``misprint`` if the price is more than a tenth away from the asset's
    (lower) median price of that day, or null.  Without an asset code, and for a
    NaN price, there is no median to judge by.
    """
    per_file = lines.groupBy("file_name", *CELLS).agg(F.count(F.lit(1)).alias("copies"))
    kept = per_file.groupBy(*CELLS).agg(F.max("copies").alias("copies")).withColumn("bad", first_bad_field(TICKS))
    typed = (F.when(F.col("bad").isNull(), column).alias(name) for name, column in zip(TICK_COLUMNS, typed_columns(TICKS)))
    trades = with_trade_date(kept.select(*typed, "bad", F.struct(*CELLS).alias("line"), F.explode(F.sequence(F.lit(1), "copies"))).drop("col"))
    priced = trades.where("assetCode IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    medians = priced.groupBy("assetCode", "date").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("median"))
    misprint = F.expr("NOT isnan(price) AND price != median AND abs(price - median) > abs(median) / 10")
    reason = F.coalesce("bad", F.when(misprint, "misprint"))
    return trades.join(medians, ["assetCode", "date"], "left").select(*TICK_COLUMNS, reason.alias("reason"), "line")


def load_exports(spark: SparkSession, lake: Lake, lines: DataFrame) -> DataFrame:
    """Replace the lake's ``ticks`` view with the good trades of ``lines`` and quarantine the others.

    Returns every trade with its ``reason`` (see :func:`judge_exports`).
    """
    judged = materialize(judge_exports(lines))
    write_view(spark, lake, TICKS, with_trade_date(judged.where("reason IS NULL").select(*TICK_COLUMNS)))
    replace_table(judged.where("reason IS NOT NULL").select("line.*", "reason"), lake.table(QUARANTINE), lake.view_dir(QUARANTINE))
    return judged.drop("line")


def load_rolling_exports(spark: SparkSession, lake: Lake, landing: str) -> DataFrame:
    """Load the table ``rolling_ticks`` of a landing folder (see :func:`load_exports`)."""
    return load_exports(spark, lake, read_delivered(spark, landing, "rolling_ticks"))


def assets_moving_together(spark: SparkSession, landing: str) -> DataFrame:
    """Pairs of assets in ``rolling_ticks`` whose daily closes move together (see :func:`moving_together`)."""
    trades = judge_exports(read_delivered(spark, landing, "rolling_ticks"))
    return moving_together(trades.where("reason IS NULL").select(*TICK_COLUMNS))
