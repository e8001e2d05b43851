"""Candles from ticks, forecasts, and deliveries in mixed layouts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pricelake.operators.series import latest_diffs
from pricelake.plans.deliveries import QUARANTINE, load_deliveries

NOON = dt.datetime(2025, 2, 3, 12)
CANDLES = "assetCode string, datetime timestamp_ntz, open double, high double, low double, close double, vol double, date date"


def _bars(spark, closes: dict[str | None, list[float]]):
    rows = [(a, NOON + dt.timedelta(minutes=i), c, c, c, c, 1.0, NOON.date()) for a, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, CANDLES)


def test_latest_diffs_of_repeated_last_rows(spark):
    bars = _bars(spark, {"A": [1.0, 4.0], "B": [7.0], None: [1.0, 2.0]})
    assert {r.assetCode: r.close_diff for r in latest_diffs(bars).collect()} == {"A": 3.0, "B": None}
    assert {r.assetCode: r.close_diff for r in latest_diffs(bars.union(bars)).collect()} == {"A": 0.0, "B": 0.0}


# Invented deliveries with deliberately broken lines.
FILES = {
    "ticks.csv": ['"<VOL>","<OPENINT>","<TICKER>","<PER>","<DATE>","<TIME>","<LAST>"', '"2","","A""B,C","0","20250203","120000","1.5"', '"2","","A","0","20250203","120000","1,5"', ",,,,,,", "2,,A,0,20250203,240000,1.5"],
    "candles.csv": ["<TICKER>,<PER>,<DATE>,<TIME>,<CLOSE>,<OPEN>,<HIGH>,<LOW>,<VOL>", ",1,20250203,12:00,4,1,5,0.5,9", "A,1,20250203,12:00,4,1,5,0.5", "A,1,20250230,12:00,4,1,5,0.5,9"],
    "bare.csv": ["A,0,20250203,120000,1.5,2"],
}


def test_mixed_deliveries_are_loaded_or_quarantined(spark, lake):
    lines = [(i * 10 + j, name, text) for i, (name, texts) in enumerate(FILES.items()) for j, text in enumerate(texts)]
    df = spark.createDataFrame(lines, "line_id long, file_name string, text string")
    found = {r.line_id: tuple(r)[2:] for r in load_deliveries(spark, lake, df).collect()}
    nothing = (None,) * 7
    assert found == {
        1: ("ticks", None, 'A"B,C', NOON, 1.5, 1.5, 1.5, 1.5, 2.0),
        2: ("ticks", "last", *nothing), 3: ("ticks", "date", *nothing), 4: ("ticks", "time", *nothing),
        11: ("candles", None, None, NOON, 1.0, 5.0, 0.5, 4.0, 9.0),
        12: ("candles", "line", *nothing), 13: ("candles", "date", *nothing),
        20: (None, "header", *nothing),
    }
    kept = {r.line_id: r.text for r in spark.table(lake.table(QUARANTINE)).collect()}
    assert kept == {i: text for i, _, text in lines if i in found and found[i][1]}
    assert spark.table(lake.table("ticks")).count() == spark.table(lake.table("candles")).count() == 1


def test_failed_load_leaves_the_tables(spark, lake):
    df = spark.createDataFrame([(0, "a", FILES["candles.csv"][0]), (1, "a", FILES["candles.csv"][1])], "line_id long, file_name string, text string")
    load_deliveries(spark, lake, df)
    with pytest.raises(Exception, match="broken"):
        load_deliveries(spark, lake, df.selectExpr("line_id", "file_name", "IF(line_id = 1, raise_error('broken'), text) AS text")).collect()
    assert spark.table(lake.table("candles")).count() == 1
