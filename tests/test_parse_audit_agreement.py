"""The failing parse and the line audit agree on randomly built cells."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from pricelake.operators.parse import invalid_lines, parse
from pricelake.sources.vendor import CANDLES, TICKS

# Cell values below are made up for the test; many are deliberately malformed.
DATES = ["20250203", "20240229", "20250229", "20251301", "2025020", "202502030", "", None, "2025-02-03", "20250431"]
TICK_TIMES = ["070058", "235959", "240000", "236000", "7005", "07:00:58", "", None, "0700580"]
CANDLE_TIMES = ["07:00", "07:00:05", "07:00:05.1", "07:00:05.123456789", "7:00", "07:60", "24:00",
                "07:00:05.", "07:00:05.1234567890", "", None, "070005"]
NUMBERS = ["1", "1.5", " 2 ", "-3.25", "+4", ".5", "5.", "1e3", "1.872350E+02", "NaN", "-Infinity",
           "abc", "1,5", "1d", "0x1p3", "inf", "", None, "1e", "--1", "1 2"]


def random_lines(layout, n, seed):
    rng = random.Random(seed)
    times = TICK_TIMES if layout is TICKS else CANDLE_TIMES
    rows = []
    for i in range(n):
        good = rng.random() < 0.5
        date = "20250203" if good else rng.choice(DATES)
        time = (times[0] if good else rng.choice(times))
        numbers = [("1.5" if good else rng.choice(NUMBERS)) for _ in layout.numbers]
        rows.append((i, "f.csv", rng.choice(["A", None, "B "]), "0", date, time, *numbers))
    return rows


@pytest.mark.parametrize("layout", [TICKS, CANDLES], ids=["ticks", "candles"])
def test_parse_fails_exactly_on_audited_lines(spark, layout):
    schema = "line_id long, file_name string, " + ", ".join(f"{c} string" for c in layout.columns)
    lines = spark.createDataFrame(random_lines(layout, 300, seed=11), schema)
    bad = {r.line_id for r in invalid_lines(lines, layout, "t").collect()}
    assert 0 < len(bad) < 300
    good_lines = lines.where(~lines.line_id.isin(list(bad))).select(*layout.columns)
    assert parse(good_lines, layout).count() == 300 - len(bad)
    parse(good_lines, layout).collect()  # every column evaluated, nothing raised
    for line_id in sorted(bad)[:12]:
        one = lines.where(lines.line_id == line_id).select(*layout.columns)
        with pytest.raises(PySparkException):
            parse(one, layout).collect()
