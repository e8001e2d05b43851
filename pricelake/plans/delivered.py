"""Jobs over delivered-line tables.

A delivered-line table records vendor lines as they arrived, one row per line:
``line_id`` (unique per line), ``file_name`` (the file it came in), the vendor
cells as text and, for live feeds, ``arrived_at``.  A landing folder holds four
such Parquet tables: ``tick_rows`` and ``candle_rows`` (bulk exports),
``tick_feed`` and ``candle_feed`` (live feed deliveries).

These jobs type, date, order and audit the lines straight from those tables,
without a trip through CSV files.  Each takes the session and the landing
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators.ordering import number_by_time
from pricelake.operators.parse import invalid_lines, parse, with_trade_date
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout

BULK_TABLES = {TICKS.entity: "tick_rows", CANDLES.entity: "candle_rows"}
FEED_TABLES = {TICKS.entity: "tick_feed", CANDLES.entity: "candle_feed"}


def read_delivered(spark: SparkSession, landing: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landing.rstrip('/')}/{name}.parquet")


def bulk_vendor_lines(spark: SparkSession, landing: str, layout: VendorLayout) -> DataFrame:
    """The raw vendor cells of the bulk export lines (column pruning skips the rest)."""
    return read_delivered(spark, landing, BULK_TABLES[layout.entity]).select(*layout.columns)


def parsed_bulk_ticks(spark: SparkSession, landing: str) -> DataFrame:
    """Bulk tick lines typed: ``assetCode, datetime, price, vol``."""
    return parse(bulk_vendor_lines(spark, landing, TICKS), TICKS)


def parsed_bulk_candles(spark: SparkSession, landing: str) -> DataFrame:
    """Bulk candle lines typed: ``assetCode, datetime, open, high, low, close, vol``."""
    return parse(bulk_vendor_lines(spark, landing, CANDLES), CANDLES)


def dated_bulk_ticks(spark: SparkSession, landing: str) -> DataFrame:
    return with_trade_date(parsed_bulk_ticks(spark, landing))


def dated_bulk_candles(spark: SparkSession, landing: str) -> DataFrame:
    return with_trade_date(parsed_bulk_candles(spark, landing))


def bulk_ticks_by_time(spark: SparkSession, landing: str) -> DataFrame:
    """Dated bulk ticks numbered ``pos`` 1..n in one ascending order of time."""
    return number_by_time(dated_bulk_ticks(spark, landing))


def bulk_candles_by_time(spark: SparkSession, landing: str) -> DataFrame:
    """Dated bulk candles numbered ``pos`` 1..n in one ascending order of time."""
    return number_by_time(dated_bulk_candles(spark, landing))


def _invalid(spark: SparkSession, landing: str, layout: VendorLayout) -> DataFrame:
    found = None
    for name in (BULK_TABLES[layout.entity], FEED_TABLES[layout.entity]):
        lines = read_delivered(spark, landing, name)
        part = invalid_lines(lines, layout, name)
        found = part if found is None else found.unionByName(part)
    return found


def invalid_tick_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Bulk and feed tick lines the typed parse would reject, with the first bad field."""
    return _invalid(spark, landing, TICKS)


def invalid_candle_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Bulk and feed candle lines the typed parse would reject, with the first bad field."""
    return _invalid(spark, landing, CANDLES)


def _redelivered(lines: DataFrame, layout: VendorLayout, source: str) -> DataFrame:
    cells = [*layout.raw_columns(), *(cell.isNull() for cell in layout.raw_columns())]
    # Two sums of 64-bit line hashes tell files apart whatever the order of their lines.
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)"))
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), total(1).alias("sum_1"), total(2).alias("sum_2"))
    same = Window.partitionBy("lines", "sum_1", "sum_2")
    named = files.withColumn("first_file", F.min("file_name").over(same)).where("file_name != first_file")
    return named.select(F.lit(source).alias("source"), "file_name", "first_file", "lines")


def redelivered_files(spark: SparkSession, landing: str) -> DataFrame:
    """Bulk export files whose lines another file has too: ``source, file_name, first_file, lines``.

    Loading them would put every price in them into the views twice.  Files
    match if they hold the same lines equally often, in any order, cells compared
    as text.  ``first_file`` is the match whose name comes first; it is not
    reported itself.  Lines are summed up to one row per file before any two
    files are compared.
    """
    candles, ticks = (_redelivered(read_delivered(spark, landing, BULK_TABLES[x.entity]), x, BULK_TABLES[x.entity]) for x in (CANDLES, TICKS))
    return candles.unionByName(ticks)
