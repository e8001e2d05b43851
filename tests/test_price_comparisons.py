"""Volatility, similar days, assets moving together, overlapping exports and late ticks against plain recounts."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from pricelake.operators.comovement import moving_together
from pricelake.operators.volatility import volatility_in_range
from pricelake.plans import batch
from pricelake.plans.deliveries import QUARANTINE
from pricelake.plans.rolling_exports import assets_moving_together, load_exports
from pricelake.sources.vendor import TICKS
from test_delivered_sql import SQL_DIR, multiset, run_sql

CANDLE = "assetCode string, datetime timestamp_ntz, open double, high double, low double, close double, vol double, date date"
TICK = "assetCode string, datetime timestamp_ntz, price double, vol double"
DAY = dt.datetime(2025, 2, 3)


def some_candles(rng, codes, count):
    rows = []
    for _ in range(count):
        at = DAY + dt.timedelta(days=rng.choice([0, 1, 3, 4]), hours=rng.choice([0, 7, 8, 12, 23]), minutes=rng.randint(0, 5))
        rows.append((rng.choice(codes), at, *[float(rng.choice([0, 1, 2, 3, 5])) for _ in range(5)], at.date()))
    return rows + rows[:4] + [(None, DAY, 1.0, 1.0, 1.0, 1.0, 1.0, DAY.date()), ("A", DAY, 1.0, 1.0, 1.0, math.nan, 1.0, DAY.date())]


def series(rows):
    """Every asset's complete candles in order."""
    kept = sorted(row for row in rows if row[0] is not None and not any(math.isnan(x) for x in row[2:7]))
    return {code: [row for row in kept if row[0] == code] for code in {row[0] for row in kept}}


@pytest.mark.parametrize("seed", range(2))
def test_volatility_crosses_hours_and_nights(spark, seed):
    rows = some_candles(random.Random(seed), ["A", "B", "b"], 90) + [("C", DAY + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, 1.0, DAY.date())]
    start, end = DAY + dt.timedelta(hours=7, minutes=2), DAY + dt.timedelta(days=3, hours=12, minutes=3)
    want = {}
    for code, candles in series(rows).items():
        closes = [row[5] for row in candles if start <= row[1] < end]
        changes = [b / a - 1 for a, b in zip(closes, closes[1:]) if a]
        if closes:
            want[code] = (len(changes), pytest.approx(statistics.stdev(changes)) if len(changes) > 1 else None)
    found = volatility_in_range(spark.createDataFrame(rows, CANDLE), start, end).collect()
    assert {row.assetCode: (row.changes, row.volatility) for row in found} == want
    assert volatility_in_range(spark.createDataFrame([], CANDLE), start, end).count() == 0


def test_assets_moving_together_are_found_without_comparing_all(spark):
    rng = np.random.default_rng(3)
    paths = rng.standard_normal((6, 45)) * 0.02
    rows, changes = [], {}
    for asset in range(60):
        moves = paths[asset % 6] + rng.standard_normal(45) * rng.choice([0.002, 0.008, 0.02])
        price, seen = 100.0, {}
        for day, move in enumerate(moves):
            if rng.random() < 0.05:
                continue
            price *= 1 + move
            seen[day] = price
            rows.append((f"A{asset:02}", DAY + dt.timedelta(days=day), float(price), 1.0))
        days = list(seen)
        changes[f"A{asset:02}"] = {day: seen[day] / seen[before] - 1 for before, day in zip(days, days[1:])}
    want = {}
    for a, b in combinations(sorted(changes), 2):
        common = sorted(changes[a].keys() & changes[b].keys())
        found = np.corrcoef([changes[a][day] for day in common], [changes[b][day] for day in common])[0, 1]
        if len(common) >= 20 and found >= 0.9:
            want[a, b] = (len(common), pytest.approx(found))
    # Odd rows: a price that never moves, a close of 0, an infinite one, none at all.
    for day in range(45):
        at = DAY + dt.timedelta(days=day)
        rows += [("flat", at, 5.0, 1.0), ("odd", at, [0.0, math.inf, 1.0][day % 3], 1.0), ("nan", at, math.nan, 1.0), (None, at, 5.0, 1.0)]
    found = {(row.asset_a, row.asset_b): (row.days, row.correlation) for row in moving_together(spark.createDataFrame(rows, TICK)).collect()}
    assert len(want) > 30 and len(found) >= 0.9 * len(want)
    assert all(want[pair] == values for pair, values in found.items())


def test_overlapping_exports_store_each_trade_once(spark, lake):
    line = lambda file, last, time="100000", ticker="AAA", date="20250203": (file, ticker, "0", date, time, last, "1")
    first = [line("a", "10"), line("a", "10"), line("a", "11"), line("a", "10.5", "100001"), line("a", "1.2", "100002"), line("a", "NaN"), line("a", "900", ticker=None)]
    second = [line("b", "10"), line("b", "11"), line("b", "11"), line("b", "11,5"), line("b", None, date="20250230")]
    again = [("c", *row[1:]) for row in first]
    schema = "file_name string, ticker string, per string, date string, time string, last string, vol string"
    shown = lambda rows: sorted(str((row.assetCode, row.price, row.reason)) for row in load_exports(spark, lake, spark.createDataFrame(rows, schema)).collect())
    want = [("AAA", 10.0, None)] * 2 + [("AAA", 11.0, None)] * 2 + [("AAA", 10.5, None), ("AAA", 1.2, "misprint"), ("AAA", math.nan, None), (None, 900.0, None), (None, None, "last"), (None, None, "date")]
    assert shown(first + second) == sorted(map(str, want))
    assert shown(first + second + again) == sorted(map(str, want))
    assert batch.view(spark, lake, TICKS).count() == 7
    assert sorted(str(row.last) for row in spark.table(lake.table(QUARANTINE)).collect()) == ["1.2", "11,5", "None"]
    assert shown([]) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moving_assets_match_sql(spark, test_data_dir, folder):
    _, want = run_sql(test_data_dir / folder, (SQL_DIR / "assets_moving_together.sql").read_text())
    assert multiset(assets_moving_together(spark, str(test_data_dir / folder)).collect()) == multiset(want)
