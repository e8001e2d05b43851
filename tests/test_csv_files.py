from __future__ import annotations

import pytest

from conftest import CANDLE_HEADER, CANDLE_LINES, TICK_HEADER, TICK_LINES, write_csv
from pricelake.plans import batch
from pricelake.sources.csv_files import (
    import_raw, read_lake_csv, read_vendor_csv, write_vendor_csv,
)
from pricelake.sources.raw_zone import read_raw_zone
from pricelake.sources.vendor import CANDLES, TICKS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scan_keeps_cells_as_text(spark, workdir):
    write_csv(workdir / "v" / "a.csv", TICK_HEADER, [
        "012345,0,20250203,090000, 1.5 ,7",
        ",,20250203,000001,NaN,1.0000e+00",
        "КРВТ ,0,20250203,090000,1,1",
    ])
    got = rows(read_vendor_csv(spark, str(workdir / "v"), TICKS))
    assert got == sorted([
        ("012345", "0", "20250203", "090000", " 1.5 ", "7"),
        (None, None, "20250203", "000001", "NaN", "1.0000e+00"),
        ("КРВТ ", "0", "20250203", "090000", "1", "1"),
    ], key=repr)


def test_scan_reads_columns_by_header_name(spark, workdir):
    write_csv(workdir / "v" / "a.csv", "<VOL>,<LAST>,<TIME>,<DATE>,<PER>,<TICKER>,<EXTRA>",
              ["7,1.5,090000,20250203,0,AAA,x"])
    got = read_vendor_csv(spark, str(workdir / "v" / "*.csv"), TICKS).collect()
    assert tuple(got[0]) == ("AAA", "0", "20250203", "090000", "1.5", "7")


def test_scan_fails_on_missing_vendor_column(spark, workdir):
    # a made-up delivery whose header lacks <VOL>
    write_csv(workdir / "v" / "a.csv", "<TICKER>,<PER>,<DATE>,<TIME>,<LAST>", ["AAA,0,20250203,090000,1"])
    with pytest.raises(ValueError, match="VOL"):
        read_vendor_csv(spark, str(workdir / "v"), TICKS)


def test_empty_folder_reads_empty(spark, workdir):
    (workdir / "empty").mkdir()
    df = read_vendor_csv(spark, str(workdir / "empty"), TICKS)
    assert df.count() == 0 and df.columns == list(TICKS.columns)


def test_write_then_read_round_trips_every_cell(spark, workdir):
    cells = [("  A B ", None, "20250203", "090000", " 1.5", "2 "), ("a,b", "0", "20250203", "090000", 'x"y', "1")]
    write_vendor_csv(spark.createDataFrame(cells, TICKS.raw_schema), str(workdir / "out"), TICKS, "overwrite")
    assert rows(read_lake_csv(spark, str(workdir / "out"), TICKS)) == sorted(cells, key=repr)


def test_import_replaces_only_the_import_folder(spark, workdir, lake):
    write_csv(workdir / "v" / "t1.csv", TICK_HEADER, TICK_LINES)
    archived = spark.createDataFrame([("ZZZ", "0", "20250203", "090000", "1", "1")], TICKS.raw_schema)
    write_vendor_csv(archived, lake.stream_dir("ticks") + "/0", TICKS, "overwrite")
    first = import_raw(spark, str(workdir / "v"), lake, TICKS).count()
    again = import_raw(spark, str(workdir / "v"), lake, TICKS).count()
    assert first == again == len(TICK_LINES)
    zone = rows(read_raw_zone(spark, lake, TICKS))
    assert len(zone) == len(TICK_LINES) + 1 and ("ZZZ", "0", "20250203", "090000", "1", "1") in zone


def test_raw_zone_ignores_other_files(spark, workdir, lake):
    write_csv(workdir / "v" / "c.csv", CANDLE_HEADER, CANDLE_LINES)
    import_raw(spark, str(workdir / "v"), lake, CANDLES)
    (workdir / "lake" / "raw" / "candles" / "notes.txt").write_text("not a vendor file")
    assert read_raw_zone(spark, lake, CANDLES).count() == len(CANDLE_LINES)


def test_acquire_counts_both_imports(spark, workdir, lake):
    write_csv(workdir / "c" / "c.csv", CANDLE_HEADER, CANDLE_LINES)
    write_csv(workdir / "t" / "t.csv", TICK_HEADER, TICK_LINES)
    for _ in range(2):
        got = dict(batch.acquire_raw_files(spark, lake, str(workdir / "c"), str(workdir / "t")).collect())
        assert got == {"candles": len(CANDLE_LINES), "ticks": len(TICK_LINES)}


def test_import_reads_dated_subfolders_when_asked(spark, workdir, lake):
    write_csv(workdir / "v" / "2025-02-03" / "a.csv", TICK_HEADER, TICK_LINES[:2])
    write_csv(workdir / "v" / "2025-02-04" / "b.csv", TICK_HEADER, TICK_LINES[2:])
    (workdir / "v" / "README.txt").write_text("delivery notes, not data")
    assert import_raw(spark, str(workdir / "v"), lake, TICKS, recursive=True).count() == len(TICK_LINES)


def test_files_are_read_by_column_name(spark, workdir, lake):
    write_csv(workdir / "v" / "a.csv", TICK_HEADER, ["AAA,0,20250203,090000,1.5,7"])
    write_csv(workdir / "v" / "b.csv", "<VOL>,<LAST>,<TIME>,<DATE>,<PER>,<TICKER>", ["8,2.5,090001,20250203,0,BBB"])
    write_csv(workdir / "v" / "c.csv", "<TICKER>,<EXTRA>,<PER>,<DATE>,<TIME>,<LAST>,<VOL>", ["CCC,x,0,20250203,090002,3.5,9"])
    write_csv(workdir / "v" / "d.csv", ",".join(f'"{cell}"' for cell in TICK_HEADER.split(",")), ['"D,D","0","20250203","090003","4.5","1"'])
    want = sorted([
        ("AAA", "0", "20250203", "090000", "1.5", "7"),
        ("BBB", "0", "20250203", "090001", "2.5", "8"),
        ("CCC", "0", "20250203", "090002", "3.5", "9"),
        ("D,D", "0", "20250203", "090003", "4.5", "1"),
    ], key=repr)
    assert rows(read_vendor_csv(spark, str(workdir / "v"), TICKS)) == want
    assert rows(import_raw(spark, str(workdir / "v"), lake, TICKS)) == want


def test_a_file_without_full_header_fails_the_read_by_name(spark, workdir):
    write_csv(workdir / "v" / "a.csv", TICK_HEADER, TICK_LINES)
    # made-up deliveries without a header and without <VOL>
    write_csv(workdir / "v" / "bare.csv", TICK_LINES[0], TICK_LINES[1:])
    with pytest.raises(ValueError, match="bare.csv"):
        read_vendor_csv(spark, str(workdir / "v"), TICKS)
    write_csv(workdir / "w" / "short.csv", "<TICKER>,<PER>,<DATE>,<TIME>,<LAST>", ["AAA,0,20250203,090000,1"])
    with pytest.raises(ValueError, match="short.csv lacks <VOL>"):
        read_vendor_csv(spark, str(workdir / "w"), TICKS)


def test_folders_without_files_read_as_empty(spark, workdir, lake):
    (workdir / "none").mkdir()
    assert read_vendor_csv(spark, str(workdir / "none"), TICKS).count() == 0
    assert read_lake_csv(spark, lake.stream_dir("ticks"), TICKS).count() == 0


def test_headers_are_found_when_a_sort_spills(spark, workdir):
    for i in range(4):
        write_csv(workdir / "v" / f"{i}.csv", TICK_HEADER, [f"AAA,0,20250203,090000,{k},{i}" for k in range(9000)])
    assert read_vendor_csv(spark, str(workdir / "v"), TICKS).count() == 4 * 9000


def test_two_column_orders_in_files_of_any_name(spark, workdir):
    names = ["a b.csv", "a[1].csv", "a%20b.csv", "{x,y}*?.csv", "ü+&#.csv"]
    for i, name in enumerate(names):
        write_csv(workdir / "v" / name, "<VOL>,<LAST>,<TIME>,<DATE>,<PER>,<TICKER>", [f"{i},2.5,090001,20250203,0,BBB"])
    write_csv(workdir / "v" / "a1.csv", TICK_HEADER, ["AAA,0,20250203,090000,1.5,7"])
    got = rows(read_vendor_csv(spark, str(workdir / "v"), TICKS))
    assert got == [("AAA", "0", "20250203", "090000", "1.5", "7"), *(("BBB", "0", "20250203", "090001", "2.5", str(i)) for i in range(len(names)))]
