from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators.ordering import number_by_time
from pricelake.operators.series import DIFF_FRAME_COLUMNS
from pricelake.operators.split import TIE_ORDER, chronological_split, train_size

DIFF_SCHEMA = "datetime timestamp_ntz, assetCode string, date date, " + ", ".join(
    f"{c} double" for c in DIFF_FRAME_COLUMNS[3:]
)


def random_diffs(spark, n, seed, step=dt.timedelta(minutes=1)):
    rng = random.Random(seed)
    base = dt.datetime(2025, 2, 3, 23, 58)
    rows = []
    for _ in range(n):
        t = base + step * rng.randint(0, 4)  # heavy ties, crosses midnight
        rows.append((t, rng.choice(["A", "B", "C"]), t.date(), *[float(rng.randint(-1, 1)) for _ in range(10)]))
    return spark.createDataFrame(rows, DIFF_SCHEMA)


def brute_force_train(df, k):
    w = Window.orderBy(*TIE_ORDER)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("n, step", [
    *((n, dt.timedelta(minutes=1)) for n in (0, 1, 2, 3, 4, 7, 60)),
    (60, dt.timedelta(microseconds=1)),  # all in the cut second
    (61, dt.timedelta(microseconds=400_000)),
])
def test_split_equals_global_top_k(spark, n, step):
    df = random_diffs(spark, n, n, step)
    split = chronological_split(df)
    k = n - (3 * n) // 10
    assert (split.n, split.k, split.test_rows) == (n, k, n - k)
    train, hold = multiset(split.train), multiset(split.holdout)
    assert train == multiset(brute_force_train(df, k))
    assert sorted(train + hold) == multiset(df)
    if 0 < k:
        assert split.last_train_datetime == max(r[0] for r in train)
    if k < n:
        assert split.first_test_datetime == min(r[0] for r in hold)
        assert split.last_train_datetime is None or split.last_train_datetime <= split.first_test_datetime


def test_split_is_the_same_in_every_time_zone(spark):
    """Bars from 02:00 to 03:40 on a day when New York's clocks leave that hour out."""
    start = dt.datetime(2025, 3, 9, 2)
    rows = [(start + dt.timedelta(minutes=i), "A", start.date(), *[float(i)] * 10) for i in range(101)]
    df = spark.createDataFrame(rows, DIFF_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for some in (df, df.where("datetime < '2025-03-09 02:45'")):
            n = some.count()
            split = chronological_split(some)
            assert multiset(split.train) == multiset(brute_force_train(some, train_size(n)))
            assert split.holdout.count() == n - train_size(n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_train_size_is_exact():
    assert [train_size(n) for n in range(11)] == [0, 1, 2, 3, 3, 4, 5, 5, 6, 7, 7]
    big = 10**18 + 7
    assert train_size(big) == big - (3 * big) // 10


def test_number_by_time_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 2, 3, 9)
    rows = [(rng.choice(["A", None, "B"]), base + dt.timedelta(seconds=rng.randint(0, 20)),
             float(rng.randint(0, 3))) for _ in range(500)]
    df = spark.createDataFrame(rows, "assetCode string, datetime timestamp_ntz, price double")
    got = number_by_time(df).collect()
    assert sorted(r.pos for r in got) == list(range(1, 501))
    ordered = sorted(got, key=lambda r: r.pos)
    assert all(a.datetime <= b.datetime for a, b in zip(ordered, ordered[1:]))
    # each timestamp owns exactly the positions a global sort gives it
    by_time = {}
    for r in got:
        by_time.setdefault(r.datetime, []).append(r.pos)
    start = 1
    for t in sorted(by_time):
        assert sorted(by_time[t]) == list(range(start, start + len(by_time[t])))
        start += len(by_time[t])


def test_number_by_time_on_empty_input(spark):
    df = spark.createDataFrame([], "assetCode string, datetime timestamp_ntz, price double")
    assert number_by_time(df).count() == 0
