from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import CANDLE_HEADER, CANDLE_LINES, TICK_HEADER, TICK_LINES, write_csv
from pricelake.operators.parse import parse_ticks, with_trade_date
from pricelake.plans import batch
from pricelake.sources.csv_files import import_raw
from pricelake.sources.vendor import CANDLES, TICKS


def build(spark, workdir, lake, layout, header, lines):
    write_csv(workdir / "v" / layout.entity / "f.csv", header, lines)
    import_raw(spark, str(workdir / "v" / layout.entity), lake, layout)
    return batch.build_view(spark, lake, layout)


def test_ticks_view_lookup(spark, workdir, lake):
    view = build(spark, workdir, lake, TICKS, TICK_HEADER, TICK_LINES)
    assert view.count() == 5
    assert view.columns == ["assetCode", "datetime", "price", "vol", "date"]
    aaa = batch.mart_ticks(spark, lake, "AAA", dt.date(2018, 1, 30)).collect()
    assert len(aaa) == 3  # the repeat survives
    assert batch.mart_ticks(spark, lake, "O'X", dt.date(2018, 1, 30)).count() == 1
    assert batch.mart_ticks(spark, lake, "O'X' OR '1'='1", dt.date(2018, 1, 30)).count() == 0
    assert batch.mart_ticks(spark, lake, None, dt.date(2018, 1, 30)).count() == 0


def test_lookup_reads_only_one_partition(spark, workdir, lake):
    build(spark, workdir, lake, CANDLES, CANDLE_HEADER, CANDLE_LINES)
    files = batch.mart_candles(spark, lake, "AAA", dt.date(2018, 1, 30)).inputFiles()
    assert files and all("/assetCode=AAA/date=2018-01-30/" in file for file in files)
    assert batch.mart_candles(spark, lake, "AAA", dt.date(2018, 1, 30)).count() == 3


def test_codes_round_trip_through_partitions(spark, lake):
    codes = ["012345", "A'BCDE", "КРВТ", "abcd", "ABCD", "ABCD ", None, 'Q"Z', "IX.ABCDE"]
    raw = spark.createDataFrame(
        [(c, "0", "20250203", "090000", "1", "1") for c in codes], TICKS.raw_schema)
    view = batch.write_view(spark, lake, TICKS, with_trade_date(parse_ticks(raw)))
    assert sorted(r.assetCode or "" for r in view.collect()) == sorted(c or "" for c in codes)
    assert dict(view.dtypes)["assetCode"] == "string" and dict(view.dtypes)["date"] == "date"


def test_a_partition_is_one_file(spark, lake):
    codes = ["A%B", "a=b/c", "x{y}^[z]", "tab\tin it", "", None]  # made up to need escapes in folder names
    lines = [(code, "0", "20250203", f"09{i // 60 % 60:02d}{i % 60:02d}", str(i), "1") for i in range(3000) for code in codes]
    raw = spark.createDataFrame(lines * 2, TICKS.raw_schema)
    view = batch.write_view(spark, lake, TICKS, with_trade_date(parse_ticks(raw)))
    sizes = {row.assetCode: (row["count"], row.total) for row in view.groupBy("assetCode").agg(F.count("*").alias("count"), F.sum("price").alias("total")).collect()}
    assert sizes == {code: (6000 * (1 + (code is None)), 2.0 * sum(range(3000)) * (1 + (code is None))) for code in codes if code != ""}
    files = [name for folder, _, names in os.walk(os.path.join(lake.view_dir("ticks"), "a", "appendedBatch=-1")) for name in names]
    assert len(files) == 5  # an empty code is stored as none


def dated(spark, code, day):
    raw = spark.createDataFrame([(code, "0", day, "090000", "1", "1")], TICKS.raw_schema)
    return with_trade_date(parse_ticks(raw))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rebuild_drops_stale_partitions(spark, lake, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for code, day in (("OLD", "20250203"), ("MID", "20250204"), ("NEW", "20250205")):
            view = batch.write_view(spark, lake, TICKS, dated(spark, code, day))
            assert [r.assetCode for r in view.collect()] == [code]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_failed_rebuild_leaves_the_old_view(spark, lake):
    batch.write_view(spark, lake, TICKS, dated(spark, "OLD", "20250203"))
    with pytest.raises(PySparkException, match="malformed <DATE>"):  # a made-up impossible day
        batch.write_view(spark, lake, TICKS, dated(spark, "BAD", "20250230"))
    assert [r.assetCode for r in batch.view(spark, lake, TICKS).collect()] == ["OLD"]
    view = batch.write_view(spark, lake, TICKS, dated(spark, "NEW", "20250204"))
    assert [r.assetCode for r in view.collect()] == ["NEW"]


def test_partition_files_are_sorted_by_time(spark, lake):
    lines = [("A", "0", "20250203", f"{h:02d}{m:02d}00", "1", "1") for h in range(9, 12) for m in (30, 10, 50)]
    raw = spark.createDataFrame(list(reversed(lines)), TICKS.raw_schema)
    batch.write_view(spark, lake, TICKS, with_trade_date(parse_ticks(raw)))
    folder = os.path.join(lake.view_dir("ticks"), "a", "appendedBatch=-1", "assetCode=A", "date=2025-02-03")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            times = pq.read_table(os.path.join(folder, name)).column("datetime").to_pylist()
            assert times == sorted(times)


def test_bad_cell_fails_the_build(spark, workdir, lake):
    # a made-up line with an impossible day
    with pytest.raises(PySparkException, match="malformed <DATE>"):
        build(spark, workdir, lake, TICKS, TICK_HEADER, TICK_LINES + ["AAA,0,20250230,090000,1,1"])


def test_lake_rejects_database_names_the_catalog_cannot_hold(workdir):
    from pricelake.lake import Lake

    with pytest.raises(ValueError, match="letters, digits"):
        Lake(root=str(workdir / "x"), database="price-lake")
    assert Lake(root=str(workdir / "x"), database="Price_Lake_2").table("ticks") == "`Price_Lake_2`.`ticks`"
