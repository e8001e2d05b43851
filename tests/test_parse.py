from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException

from pricelake.operators.parse import (
    invalid_lines, parse_candles, parse_ticks, with_trade_date,
)
from pricelake.sources.vendor import CANDLES, TICKS


def ticks_raw(spark, rows):
    return spark.createDataFrame(rows, TICKS.raw_schema)


def candles_raw(spark, rows):
    return spark.createDataFrame(rows, CANDLES.raw_schema)


def test_parse_ticks_types_and_values(spark):
    raw = ticks_raw(spark, [
        ("012345", "0", "20250203", "070058", "187.23", "2"),
        (None, None, "20250203", "235959", " 1.872350E+02 ", "4.1210e+01"),
        ("A'B ", "0", "20250204", "000000", "NaN", "0"),
    ])
    got = parse_ticks(raw).collect()
    assert [r.assetCode for r in got] == ["012345", None, "A'B "]
    assert got[0].datetime == dt.datetime(2025, 2, 3, 7, 0, 58)
    assert got[1].datetime == dt.datetime(2025, 2, 3, 23, 59, 59)
    assert got[1].price == pytest.approx(187.235) and got[1].vol == pytest.approx(41.21)
    assert math.isnan(got[2].price)
    assert dict(parse_ticks(raw).dtypes)["datetime"] == "timestamp_ntz"


def test_parse_candles_time_layouts(spark):
    raw = candles_raw(spark, [
        ("AAA", "1", "20250203", "07:00", "1", "2", "0.5", "1.5", "10"),
        ("AAA", "1", "20250203", "07:01:30", "1", "2", "0.5", "1.5", "10"),
        ("AAA", "1", "20250203", "07:02:03.125", "1", "2", "0.5", "1.5", "10"),
        ("AAA", "D", "20250203", "00:00:00", "1", "2", "3", "1.5", "0"),
        ("AAA", "1", "20250203", "07:02:03.123456789", "1", "2", "0.5", "1.5", "10"),
    ])
    got = parse_candles(raw).collect()
    assert [r.datetime for r in got] == [
        dt.datetime(2025, 2, 3, 7, 0), dt.datetime(2025, 2, 3, 7, 1, 30),
        dt.datetime(2025, 2, 3, 7, 2, 3, 125000), dt.datetime(2025, 2, 3),
        dt.datetime(2025, 2, 3, 7, 2, 3, 123456),
    ]
    # low above high is kept as delivered
    assert got[3].low == 3.0 and got[3].high == 2.0


# The cells in these cases are made up for the test and deliberately malformed.
@pytest.mark.parametrize("date,time,last", [
    ("20181330", "090000", "1"),    # no month 13
    ("20250230", "090000", "1"),    # no 30 February
    ("2025023", "090000", "1"),     # seven digits
    (None, "090000", "1"),          # empty date
    ("20250203", "240000", "1"),    # hour 24
    ("20250203", "10:00:00", "1"),  # candle layout in a tick file
    ("20250203", "90000", "1"),     # five digits
    ("20250203", "090000", "abc"),  # not a number
    ("20250203", "090000", "1,5"),  # decimal comma
    ("20250203", "090000", "1d"),   # Java suffix, not a vendor number
    ("20250203", "090000", "inf"),  # only Infinity is spelled out
    ("20250203", "090000", None),   # empty number
])
def test_parse_ticks_rejects_bad_cells(spark, date, time, last):
    raw = ticks_raw(spark, [("AAA", "0", date, time, last, "1")])
    with pytest.raises(PySparkException, match="malformed|impossible"):
        parse_ticks(raw).collect()


@pytest.mark.parametrize("time", ["100000", "9:00", "25:00", "10:60", "10:00:00.", "10:00:00.1234567890"])
def test_parse_candles_rejects_bad_times(spark, time):
    raw = candles_raw(spark, [("AAA", "1", "20250203", time, "1", "1", "1", "1", "1")])
    with pytest.raises(PySparkException, match="malformed"):
        parse_candles(raw).collect()


@pytest.mark.parametrize("cell,value", [
    ("1e3", 1000.0), (" 7 ", 7.0), ("-2.5", -2.5), ("+Infinity", math.inf),
    ("-Infinity", -math.inf), (".5", 0.5), ("5.", 5.0),
])
def test_parse_accepts_vendor_numbers(spark, cell, value):
    raw = ticks_raw(spark, [("AAA", "0", "20250203", "090000", cell, "1")])
    assert parse_ticks(raw).first().price == value


def test_with_trade_date_uses_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = ticks_raw(spark, [("A", "0", "20250203", "000000", "1", "1"),
                                ("A", "0", "20250309", "023000", "1", "1")])
        got = with_trade_date(parse_ticks(raw)).collect()
        assert [r.date for r in got] == [dt.date(2025, 2, 3), dt.date(2025, 3, 9)]
        # 02:30 on a daylight-saving spring-forward day stays 02:30
        assert got[1].datetime == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tick_datetime_law(spark):
    raw = ticks_raw(spark, [("A", "0", d, t, "1", "1") for d, t in [
        ("20250203", "070058"), ("20240229", "235959"), ("20251231", "000000")]])
    for row, (d, t) in zip(parse_ticks(raw).collect(),
                           [("20250203", "070058"), ("20240229", "235959"), ("20251231", "000000")]):
        assert row.datetime.strftime("%Y%m%d %H%M%S") == f"{d} {t}"


def test_invalid_lines_names_first_bad_field(spark):
    rows = [
        (1, "f1", "A", "0", "20250203", "090000", "1", "1"),      # fine
        (2, "f1", None, "0", "20250203", "090000", "1", "1"),     # null ticker is fine
        (3, "f1", "A", "0", "20250230", "xx", "x", "1"),          # date first
        (4, "f2", "A", "0", "20250203", "240000", "x", "1"),      # then time
        (5, "f2", "A", "0", "20250203", "090000", " 1 ", ""),     # then vol
        (6, "f2", "A", None, "20250203", "090000", None, "1"),    # empty last
    ]
    lines = spark.createDataFrame(
        rows, "line_id long, file_name string, ticker string, per string, date string, "
              "time string, last string, vol string")
    got = {r.line_id: r.field for r in invalid_lines(lines, TICKS, "tick_rows").collect()}
    assert got == {3: "date", 4: "time", 5: "vol", 6: "last"}


def test_invalid_lines_agree_with_parse(spark):
    rows = [
        ("A", "1", "20250203", "07:00", "1", "2", "3", "4", "5"),
        ("A", "1", "20250203", "07:00:00.5", "NaN", "-Infinity", "1e-3", "4", "5"),
        ("A", "1", "20250203", "7:00", "1", "2", "3", "4", "5"),
        ("A", "1", "20250203", "07:00", "1", "2", "3", "4", "0x1p3"),
    ]
    for i, row in enumerate(rows):
        raw = candles_raw(spark, [row])
        lines = raw.selectExpr(f"{i} AS line_id", "'f' AS file_name", "*")
        bad = invalid_lines(lines, CANDLES, "candle_rows").count() > 0
        try:
            parse_candles(raw).collect()
            parsed = True
        except PySparkException:
            parsed = False
        assert bad != parsed, row
