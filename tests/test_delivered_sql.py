"""The jobs over delivered-line tables agree with the SQL beside them."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import pricelake.plans
from pricelake.plans import delivered

SQL_DIR = Path(pricelake.plans.__file__).parent
JOBS = [
    "parsed_bulk_ticks", "parsed_bulk_candles", "dated_bulk_ticks", "dated_bulk_candles",
    "bulk_ticks_by_time", "bulk_candles_by_time", "invalid_tick_lines", "invalid_candle_lines",
    "redelivered_files",
]


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def run_sql(folder: Path, sql: str):
    con = duckdb.connect()
    for table in ("tick_rows", "candle_rows", "tick_feed", "candle_feed", "rolling_ticks"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder / (table + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("job", ["invalid_tick_lines", "invalid_candle_lines"])
def test_line_report_on_dirty_tables(spark, test_data_dir, job):
    folder = test_data_dir / "odd"
    df = getattr(delivered, job)(spark, str(folder))
    _, want = run_sql(folder, (SQL_DIR / f"{job}.sql").read_text())
    got = df.collect()
    assert len(got) > 0
    assert multiset(got) == multiset(want)
