from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import CANDLE_LINES
from pricelake.operators.parse import parse_candles, with_trade_date
from pricelake.operators.series import (
    DIFF_FRAME_COLUMNS, VALUES, diff_frame, drop_incomplete_rows, lag_diff, lead_diff, row_count,
)
from pricelake.sources.vendor import CANDLES

SCHEMA = ("assetCode string, datetime timestamp_ntz, open double, high double, "
          "low double, close double, vol double, date date")


def fixture_candles(spark):
    raw = spark.createDataFrame([tuple(line.split(",")) for line in CANDLE_LINES], CANDLES.raw_schema)
    return with_trade_date(parse_candles(raw))


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def as_set(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def brute_force(df, lag=True, lead=True):
    """The same frame through one whole-series window per asset."""
    w = Window.partitionBy("assetCode").orderBy("datetime", *VALUES)
    extra = []
    if lag:
        extra += [(F.col(c) - F.lag(c).over(w)).alias(c + "_diff") for c in VALUES]
    if lead:
        extra += [(F.lead(c).over(w) - F.col(c)).alias(c + "_fut_diff") for c in VALUES]
    return df.select("*", *extra)


def test_fixture_diff_frame(spark):
    got = {
        (r.assetCode, r.datetime): r for r in diff_frame(fixture_candles(spark)).collect()
    }
    expected = {
        ("AAA", dt.datetime(2018, 1, 30, 11)): ([1, 2, 1, 2, 5], [2, 1, 1, -1, -3]),
        ("BBB", dt.datetime(2018, 1, 30, 11)): ([0, 0, 0, 0, 0], [0.5, 2, 1, 1.5, -20]),
        ("AAA", dt.datetime(2018, 1, 30, 12)): ([2, 1, 1, -1, -3], [-1, 3, 1, 5, 8]),
        ("AAA", dt.datetime(2018, 1, 31, 10)): ([-1, 3, 1, 5, 8], [5, 1, 3, -1, -2]),
        ("BBB", dt.datetime(2018, 1, 31, 10)): ([0.5, 2, 1, 1.5, -20], [1.5, -0.5, 1, -0.5, 10]),
    }
    assert set(got) == set(expected)
    for key, (diffs, futs) in expected.items():
        row = got[key]
        assert [row[c + "_diff"] for c in VALUES] == diffs
        assert [row[c + "_fut_diff"] for c in VALUES] == futs
    assert list(diff_frame(fixture_candles(spark)).columns) == list(DIFF_FRAME_COLUMNS)
    assert row_count(diff_frame(fixture_candles(spark))).first().n == 5


def random_candles(spark, seed, n=400):
    rng = random.Random(seed)
    codes = ["A", "B", "b", "B ", None]
    start = dt.datetime(2025, 2, 3, 23, 0)
    rows = []
    for _ in range(n):
        t = start + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 600, 1440, 3000]) * rng.randint(0, 3))
        vals = [rng.choice([1.0, 2.0, 2.5, float("nan"), float("inf")]) if rng.random() < 0.1
                else round(rng.uniform(1, 5), 1) for _ in VALUES]
        rows.append((rng.choice(codes), t, *vals, t.date()))
    rows += rows[: n // 10]  # exact repeats
    return spark.createDataFrame(rows, SCHEMA)


def test_hour_halo_equals_whole_series_window(spark):
    for seed in range(3):
        df = random_candles(spark, seed)
        both = brute_force(df)
        lag_cols = ["assetCode", "datetime", "date", *VALUES, *[c + "_diff" for c in VALUES]]
        lead_cols = ["assetCode", "datetime", "date", *VALUES, *[c + "_fut_diff" for c in VALUES]]
        assert as_set(lag_diff(df), lag_cols) == as_set(both.select(lag_cols), lag_cols)
        assert as_set(lead_diff(df), lead_cols) == as_set(both.select(lead_cols), lead_cols)
        want = drop_incomplete_rows(both.select(*DIFF_FRAME_COLUMNS))
        assert as_set(diff_frame(df), DIFF_FRAME_COLUMNS) == as_set(want, DIFF_FRAME_COLUMNS)


def test_short_series_and_nulls(spark):
    rows = [
        ("ONE", dt.datetime(2025, 2, 3, 10), 1.0, 1.0, 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        ("TWO", dt.datetime(2025, 2, 3, 10), 1.0, 1.0, 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        ("TWO", dt.datetime(2025, 2, 4, 10), 2.0, 2.0, 2.0, 2.0, 2.0, dt.date(2025, 2, 4)),
        (None, dt.datetime(2025, 2, 3, 10), 1.0, 1.0, 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        (None, dt.datetime(2025, 2, 3, 11), 2.0, 2.0, 2.0, 2.0, 2.0, dt.date(2025, 2, 3)),
        (None, dt.datetime(2025, 2, 3, 12), 4.0, 4.0, 4.0, 4.0, 4.0, dt.date(2025, 2, 3)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert diff_frame(df).count() == 0
    lagged = {(r.assetCode, r.datetime.hour): r.close_diff for r in lag_diff(df).collect()}
    assert lagged[(None, 11)] == 1.0 and lagged[(None, 12)] == 2.0 and lagged[("ONE", 10)] is None


def test_drop_incomplete_rows_keeps_infinity(spark):
    rows = [
        ("A", dt.datetime(2025, 2, 3), 1.0, float("inf"), 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        ("A", dt.datetime(2025, 2, 3), 1.0, float("nan"), 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        (None, dt.datetime(2025, 2, 3), 1.0, 1.0, 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
        ("A", dt.datetime(2025, 2, 3), 1.0, -float("inf"), 1.0, 1.0, 1.0, dt.date(2025, 2, 3)),
    ]
    once = drop_incomplete_rows(spark.createDataFrame(rows, SCHEMA))
    assert once.count() == 2
    assert drop_incomplete_rows(once).count() == 2
