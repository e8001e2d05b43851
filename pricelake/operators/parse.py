"""Typed parse of raw vendor rows, shared by the batch and speed layers.

A raw frame holds the vendor cells as text (columns ``ticker, per, date, time``
and the entity's numbers).  Parsing is one ``select`` of built-in expressions:

* ``assetCode`` is the ticker exactly as delivered (no trimming, no case change;
  an empty ticker stays null);
* ``datetime`` is a zone-less ``TIMESTAMP_NTZ`` wall clock;
* the numbers become doubles (blanks around, exponent form and NaN accepted).

An empty or malformed date, time or number, or an impossible day, stops the job
with an error naming the vendor column and the cell; nothing is silently
dropped.  ``<PER>`` is never read, so bar periods mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from pricelake.functions import cells
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout

TICK_COLUMNS = ("assetCode", "datetime", "price", "vol")
CANDLE_COLUMNS = ("assetCode", "datetime", "open", "high", "low", "close", "vol")

TICK_SCHEMA = StructType(
    [StructField("assetCode", StringType()), StructField("datetime", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in TICK_COLUMNS[2:]]
)
CANDLE_SCHEMA = StructType(
    [StructField("assetCode", StringType()), StructField("datetime", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in CANDLE_COLUMNS[2:]]
)


def _checked_datetime(
    date: Column, time: Column, time_ok: Callable[[Column], Column],
    build: Callable[[Column, Column], Column],
) -> Column:
    return (
        F.when(~cells.date_ok(date), cells.fail("malformed <DATE> cell", date))
        .when(~time_ok(time), cells.fail("malformed <TIME> cell", time))
        .otherwise(
            F.coalesce(
                build(date, time),
                cells.fail("impossible date and time", F.concat_ws(" ", date, time)),
            )
        )
    )


def typed_columns(layout: VendorLayout) -> list[Column]:
    """The typed columns of a raw row; evaluating them on a malformed cell fails the job."""
    d, t = F.col("date"), F.col("time")
    if layout is TICKS:
        datetime = _checked_datetime(d, t, cells.tick_time_ok, cells.tick_datetime)
    else:
        datetime = _checked_datetime(d, t, cells.candle_time_ok, cells.candle_datetime)
    numbers = [
        cells.checked_number(F.col(raw), f"<{raw.upper()}>").alias(typed)
        for raw, typed in zip(layout.numbers, layout.typed_numbers)
    ]
    return [F.col("ticker").alias("assetCode"), datetime.alias("datetime"), *numbers]


def parse_ticks(raw: DataFrame) -> DataFrame:
    """Raw tick rows -> ``assetCode, datetime, price, vol``."""
    return raw.select(*typed_columns(TICKS))


def parse_candles(raw: DataFrame) -> DataFrame:
    """Raw candle rows -> ``assetCode, datetime, open, high, low, close, vol``."""
    return raw.select(*typed_columns(CANDLES))


PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    TICKS.entity: parse_ticks,
    CANDLES.entity: parse_candles,
}


def parse(raw: DataFrame, layout: VendorLayout) -> DataFrame:
    return PARSERS[layout.entity](raw)


def with_trade_date(typed: DataFrame) -> DataFrame:
    """Add ``date``, the calendar day of the zone-less ``datetime``.

    There is no trading-session calendar: a bar at 00:00:00 belongs to its own
    day, and no time zone ever shifts the day.
    """
    return typed.withColumn("date", F.to_date("datetime"))


def first_bad_field(layout: VendorLayout) -> Column:
    """Name of the first malformed cell of a raw line, or null when it parses.

    Columns are judged in the order date, time, then the entity's numbers; a
    null ticker is fine.
    """
    time_ok = cells.tick_time_ok if layout is TICKS else cells.candle_time_ok
    expr = F.when(~cells.date_ok(F.col("date")), F.lit("date")).when(
        ~time_ok(F.col("time")), F.lit("time")
    )
    for c in layout.numbers:
        expr = expr.when(~cells.number_ok(F.col(c)), F.lit(c))
    return expr


def invalid_lines(lines: DataFrame, layout: VendorLayout, source: str) -> DataFrame:
    """Every delivered line the typed parse would reject, with its first bad field.

    ``lines`` holds ``line_id``, ``file_name`` and the raw vendor columns.  The
    result has ``source, line_id, file_name, field``; lines whose cells are all
    well formed yield nothing.  A pure projection and filter: no shuffle.
    """
    return (
        lines.select(
            F.lit(source).alias("source"), "line_id", "file_name",
            first_bad_field(layout).alias("field"),
        )
        .where(F.col("field").isNotNull())
    )
