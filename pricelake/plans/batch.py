"""Batch layer: raw zone -> typed views -> features -> forest.

Each job takes the session and a :class:`~pricelake.lake.Lake`; nothing is read
from configuration files or global paths.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.operators import model as forest_model
from pricelake.operators.parse import CANDLE_COLUMNS, TICK_COLUMNS, parse, with_trade_date
from pricelake.operators.rollup import candles_from_ticks
from pricelake.operators.series import diff_frame
from pricelake.operators.split import Split, chronological_split
from pricelake.operators.tables import ensure_database, lookup, scan_newest, scan_table, write_partitioned_table
from pricelake.sources.csv_files import import_raw
from pricelake.sources.raw_zone import read_raw_zone
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout

ENTITY_COLUMNS = {TICKS.entity: TICK_COLUMNS, CANDLES.entity: CANDLE_COLUMNS}
TICK_CANDLES = "tick_candles"


def write_view(spark: SparkSession, lake: Lake, layout: VendorLayout, dated: DataFrame) -> DataFrame:
    """Replace the entity's view with typed, dated rows and read it back."""
    ensure_database(spark, lake)
    write_partitioned_table(dated, lake.table(layout.entity), lake.view_dir(layout.entity))
    return view(spark, lake, layout)


def view(spark: SparkSession, lake: Lake, layout: VendorLayout) -> DataFrame:
    """The entity's batch view as stored: entity columns and ``date``."""
    return scan_table(spark, lake.table(layout.entity), ENTITY_COLUMNS[layout.entity])


def build_view(spark: SparkSession, lake: Lake, layout: VendorLayout) -> DataFrame:
    """Rebuild the entity's view from every raw line in the lake and return it.

    Raw zone -> typed parse -> trade date -> partitioned table, replacing the
    whole table.  A malformed cell fails the job with an error naming it.
    """
    raw = read_raw_zone(spark, lake, layout)
    return write_view(spark, lake, layout, with_trade_date(parse(raw, layout)))


def build_candles_view(spark: SparkSession, lake: Lake) -> DataFrame:
    return build_view(spark, lake, CANDLES)


def build_ticks_view(spark: SparkSession, lake: Lake) -> DataFrame:
    return build_view(spark, lake, TICKS)


def build_candles_from_ticks(spark: SparkSession, lake: Lake) -> DataFrame:
    """Roll the ticks view up into the table ``tick_candles``, laid out like the candles view.

    Assets delivered only as ticks can then be looked up and modelled as well.
    The table is replaced as a whole and returned.
    """
    write_partitioned_table(candles_from_ticks(view(spark, lake, TICKS)), lake.table(TICK_CANDLES), lake.view_dir(TICK_CANDLES))
    return tick_candles(spark, lake)


def tick_candles(spark: SparkSession, lake: Lake) -> DataFrame:
    """The candles built from ticks, with every correction made since."""
    return scan_newest(spark, lake.table(TICK_CANDLES), CANDLE_COLUMNS)


def mart_candles(spark: SparkSession, lake: Lake, asset: str | None, day: dt.date) -> DataFrame:
    """Candles of one asset on one day from the batch view (reads one partition)."""
    return lookup(view(spark, lake, CANDLES), asset, day, CANDLE_COLUMNS)


def mart_ticks(spark: SparkSession, lake: Lake, asset: str | None, day: dt.date) -> DataFrame:
    """Ticks of one asset on one day from the batch view (reads one partition)."""
    return lookup(view(spark, lake, TICKS), asset, day, TICK_COLUMNS)


def candle_diff_frame(spark: SparkSession, lake: Lake) -> DataFrame:
    return diff_frame(view(spark, lake, CANDLES))


def candle_split(spark: SparkSession, lake: Lake) -> Split:
    """The chronological 70/30 split of the candle diff frame."""
    return chronological_split(candle_diff_frame(spark, lake))


def predict_close_change(
    spark: SparkSession, lake: Lake, seed: int = forest_model.DEFAULT_SEED,
    split: Split | None = None, partitions: int = forest_model.DEFAULT_PARTITIONS,
) -> forest_model.Scored:
    """Fit the forest on the earliest 70% of diff rows and score those same rows.

    The scores are in-sample (``Scored.in_sample``), as the rows trained the
    model; :func:`predict_holdout_close_change` scores the later 30%.
    ``partitions`` is the number of tasks that share the training rows; raise it
    with their number (see :func:`pricelake.operators.model.fit_close_change_model`).
    """
    split = split or candle_split(spark, lake)
    fitted = forest_model.fit_close_change_model(split.train, seed, partitions)
    return forest_model.Scored(forest_model.predict(fitted, split.train), fitted, in_sample=True)


def predict_holdout_close_change(
    spark: SparkSession, lake: Lake, seed: int = forest_model.DEFAULT_SEED,
    split: Split | None = None, partitions: int = forest_model.DEFAULT_PARTITIONS,
) -> forest_model.Scored:
    """Fit on the training 70% and score the hold-out 30% (out of sample).

    Each asset's last training label already uses a close from the hold-out
    period, so the split leaks one bar per asset across the cut.
    """
    split = split or candle_split(spark, lake)
    fitted = forest_model.fit_close_change_model(split.train, seed, partitions)
    return forest_model.Scored(forest_model.predict(fitted, split.holdout), fitted, in_sample=False)


def forecast_next_close(
    spark: SparkSession, lake: Lake, seed: int = forest_model.DEFAULT_SEED,
    split: Split | None = None, partitions: int = forest_model.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Forecast how every asset's close changes after its latest candle.

    The forest is fitted on the training 70%, as in :func:`predict_close_change`;
    see :func:`pricelake.operators.model.forecast` for the columns.
    """
    split = split or candle_split(spark, lake)
    fitted = forest_model.fit_close_change_model(split.train, seed, partitions)
    return forest_model.forecast(fitted, view(spark, lake, CANDLES))


@dataclass(frozen=True)
class Refreshed:
    view: DataFrame
    scored: forest_model.Scored
    split: Split


def refresh_and_predict(
    spark: SparkSession, lake: Lake, seed: int = forest_model.DEFAULT_SEED,
    partitions: int = forest_model.DEFAULT_PARTITIONS,
) -> Refreshed:
    """Rebuild the candles view from the raw zone, then fit and score in one call."""
    candles = build_candles_view(spark, lake)
    split = chronological_split(diff_frame(candles))
    return Refreshed(candles, predict_close_change(spark, lake, seed, split, partitions), split)


@dataclass(frozen=True)
class BatchRefresh:
    summary: DataFrame
    candles: DataFrame
    ticks: DataFrame
    refreshed: Refreshed


def _count_row(df: DataFrame, name: str, key: str = "name", value: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(key), value)


def batch_layer_refresh(
    spark: SparkSession, lake: Lake, seed: int = forest_model.DEFAULT_SEED,
    partitions: int = forest_model.DEFAULT_PARTITIONS,
) -> BatchRefresh:
    """Rebuild the candles view and predict from it, then rebuild the ticks view.

    ``summary`` has one row per product: ``candles`` and ``ticks`` with their
    table sizes, and ``predictions`` with the number of scored training rows.
    """
    refreshed = refresh_and_predict(spark, lake, seed, partitions)
    ticks = build_ticks_view(spark, lake)
    # The condition holds for every score and makes Spark compute them.
    predictions = _count_row(refreshed.scored.predictions.where(~F.isnan("prediction")), "predictions")
    summary = (
        _count_row(refreshed.view, "candles")
        .unionByName(_count_row(ticks, "ticks"))
        .unionByName(predictions)
    )
    return BatchRefresh(summary, refreshed.view, ticks, refreshed)


def import_candles(
    spark: SparkSession, lake: Lake, sources: str | Sequence[str], recursive: bool = False,
) -> DataFrame:
    return import_raw(spark, sources, lake, CANDLES, recursive=recursive)


def import_ticks(
    spark: SparkSession, lake: Lake, sources: str | Sequence[str], recursive: bool = False,
) -> DataFrame:
    return import_raw(spark, sources, lake, TICKS, recursive=recursive)


def acquire_raw_files(
    spark: SparkSession, lake: Lake,
    candle_sources: str | Sequence[str], tick_sources: str | Sequence[str],
    recursive: bool = False,
) -> DataFrame:
    """Import vendor candle and tick files in one run; ``entity, lines`` per import."""
    candles = import_candles(spark, lake, candle_sources, recursive)
    ticks = import_ticks(spark, lake, tick_sources, recursive)
    return _count_row(candles, "candles", "entity", "lines").unionByName(
        _count_row(ticks, "ticks", "entity", "lines")
    )


def refresh_ticks_view(
    spark: SparkSession, lake: Lake, tick_sources: str | Sequence[str], recursive: bool = False,
) -> DataFrame:
    """Import vendor tick files, then rebuild the ticks view from the whole raw zone.

    Only the import folder is replaced, so archived feed batches are neither
    lost nor doubled and running the job twice gives the same table.
    """
    import_ticks(spark, lake, tick_sources, recursive)
    return build_ticks_view(spark, lake)
