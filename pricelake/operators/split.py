"""Exact chronological train / hold-out split of the diff frame.

The frame is ordered by ``datetime``, then ``assetCode``, then the five diffs
and the five future diffs; the first ``k = n - floor(0.3 n)`` rows train the
model and the rest are held out.  It is one global cut for all assets, and it
may fall inside a group of rows sharing one ``datetime``.

A global ``orderBy(...).limit(k)`` would move all k rows through one task.
Instead the cut is located with two small histograms (rows per day, then rows
per second of the cut day), both aggregated by Spark; every row before the cut
second trains and every row after it is held out, by plain filters.  Only the
rows of the cut second itself (about one bar per asset, plus repeats) are
ranked, by a range-partitioned sort of just those rows.  The result equals
the global top-k for any n, with no row cap.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.lineage import materialize
from pricelake.operators.ordering import number_rows
from pricelake.operators.series import DIFF_COLUMNS, FUT_DIFF_COLUMNS

TIE_ORDER = ("datetime", "assetCode", *DIFF_COLUMNS, *FUT_DIFF_COLUMNS)


@dataclass(frozen=True)
class Split:
    """Both sides of the cut and where it falls."""

    train: DataFrame
    holdout: DataFrame
    n: int
    k: int
    last_train_datetime: dt.datetime | None
    first_test_datetime: dt.datetime | None

    @property
    def test_rows(self) -> int:
        return self.n - self.k


def train_size(n: int, holdout_ratio: Fraction | str | float = Fraction(3, 10)) -> int:
    """k = n - floor(ratio * n), in exact integer arithmetic for any n."""
    ratio = Fraction(str(holdout_ratio)) if not isinstance(holdout_ratio, Fraction) else holdout_ratio
    return n - (ratio.numerator * n) // ratio.denominator


def _ntz(value: dt.datetime):
    """A zone-less timestamp literal; a plain literal would pass through a time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _histogram(df: DataFrame, key: str | Column) -> list[tuple]:
    # One row per day or per second of a single day: bounded by the calendar,
    # not by the number of rows.
    return sorted(
        (r[0], r[1]) for r in df.groupBy(key).agg(F.count(F.lit(1))).collect()
    )


def chronological_split(diff: DataFrame, holdout_ratio: Fraction | str | float = Fraction(3, 10)) -> Split:
    """Cut the diff frame into its earliest k rows and the rest."""
    frame = materialize(diff)
    per_day = _histogram(frame, "date")
    n = sum(c for _, c in per_day)
    k = train_size(n, holdout_ratio)
    nothing = F.lit(False)
    if k == 0:
        first = frame.agg(F.min("datetime")).first()[0] if n else None
        return Split(frame.where(nothing), frame, n, 0, None, first)
    if k == n:
        last = frame.agg(F.max("datetime")).first()[0]
        return Split(frame, frame.where(nothing), n, k, last, None)

    before = 0
    for day, count in per_day:
        if before + count >= k:
            break
        before += count
    # Truncation functions pass through the session's time zone; this does not.
    fraction = F.extract(F.lit("SECOND"), F.col("datetime")) % 1
    second = F.col("datetime") - F.make_dt_interval(secs=fraction)
    per_second = _histogram(frame.where(F.col("date") == F.lit(day)), second)
    for cut, count in per_second:
        if before + count >= k:
            break
        before += count
    take = k - before  # rows of the cut second that still train (1..count)

    start, end = _ntz(cut), _ntz(cut + dt.timedelta(seconds=1))
    earlier, later = F.col("datetime") < start, F.col("datetime") >= end
    ranked = number_rows(frame.where(~earlier & ~later), list(TIE_ORDER), "_tie")
    train = frame.where(earlier).unionByName(ranked.where(F.col("_tie") <= take).drop("_tie"))
    holdout = frame.where(later).unionByName(ranked.where(F.col("_tie") > take).drop("_tie"))
    beside = dict(ranked.where(F.col("_tie").isin(take, take + 1)).select("_tie", "datetime").collect())
    first_test = beside.get(take + 1) or frame.where(later).agg(F.min("datetime")).first()[0]
    return Split(train, holdout, n, k, beside[take], first_test)
