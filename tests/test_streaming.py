from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from conftest import CANDLE_HEADER, CANDLE_LINES, TICK_HEADER, TICK_LINES, write_csv
from pricelake.operators import tables
from pricelake.plans import batch
from pricelake.sources import fs
from pricelake.sources.csv_files import import_raw, read_lake_csv
from pricelake.sources.raw_zone import compact_raw_archive, read_raw_zone, replaced_folders
from pricelake.sources.vendor import CANDLES, TICKS
from pricelake.streaming.archive import ArchiveCheckpointError, ingest_raw_streams, start_raw_archive
from pricelake.streaming.feeds import vendor_csv_stream
from pricelake.streaming import view_append
from pricelake.streaming.view_append import ViewCheckpointError, batch_appender, start_view_appender


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def batch_folders(lake, entity):
    folder = lake.stream_dir(entity)
    return sorted(os.listdir(folder)) if os.path.exists(folder) else []


def test_archive_scenario(spark, workdir, lake):
    feed = workdir / "feed"
    feed.mkdir()
    archive = lambda: start_raw_archive(spark, str(feed), lake, TICKS, available_now=True)
    drain(archive())  # an empty folder is no error
    assert batch_folders(lake, "ticks") == []

    write_csv(feed / "in" / "a.csv", TICK_HEADER, TICK_LINES[:3])
    drain(archive())
    assert read_lake_csv(spark, lake.stream_dir("ticks") + "/0", TICKS).count() == 3

    write_csv(feed / "in" / "b.csv", TICK_HEADER, TICK_LINES[3:])
    drain(archive())
    assert read_lake_csv(spark, lake.stream_dir("ticks") + "/1", TICKS).count() == 2

    # a re-delivery under a known name, and a restart with nothing new
    time.sleep(1.1)
    write_csv(feed / "in" / "a.csv", TICK_HEADER, TICK_LINES[:3])
    drain(archive())
    drain(archive())
    assert read_lake_csv(spark, lake.stream_dir("ticks"), TICKS).count() == 5

    # the batch view reads the archive, and an import leaves it alone
    write_csv(workdir / "bulk" / "t.csv", TICK_HEADER, TICK_LINES)
    import_raw(spark, str(workdir / "bulk"), lake, TICKS)
    assert batch_folders(lake, "ticks") == ["0", "1"]
    assert batch.build_ticks_view(spark, lake).count() == 10


def test_archive_refuses_unsafe_checkpoints(spark, workdir, lake):
    feed = workdir / "feed"
    write_csv(feed / "a.csv", TICK_HEADER, TICK_LINES)
    drain(start_raw_archive(spark, str(feed), lake, TICKS, available_now=True))
    with pytest.raises(ArchiveCheckpointError, match="fresh checkpoint"):
        start_raw_archive(spark, str(feed), lake, TICKS, checkpoint=str(workdir / "other"), available_now=True)
    with pytest.raises(ArchiveCheckpointError, match="inside the raw zone"):
        start_raw_archive(spark, str(feed), lake, TICKS, checkpoint=lake.raw_dir("ticks") + "/ck")


def test_stream_source_declared_schema_and_header_check(spark, workdir):
    feed = workdir / "feed"
    feed.mkdir()
    sink = workdir / "rows"
    run = lambda: (vendor_csv_stream(spark, str(feed), CANDLES, max_files_per_trigger=1)
                   .writeStream.format("parquet").option("path", str(sink))
                   .option("checkpointLocation", str(workdir / "ck")).trigger(availableNow=True).start())
    drain(run())
    write_csv(feed / "a.csv", CANDLE_HEADER, CANDLE_LINES[:4])
    write_csv(feed / "b.csv", CANDLE_HEADER, CANDLE_LINES[4:])
    drain(run())
    assert spark.read.parquet(str(sink)).count() == len(CANDLE_LINES)
    # made-up deliveries without <VOL>, and with a line that is cut short
    write_csv(feed / "c.csv", "<TICKER>,<PER>,<DATE>,<TIME>,<HIGH>,<OPEN>,<LOW>,<CLOSE>", CANDLE_LINES[:1])
    with pytest.raises(StreamingQueryException, match="c.csv lacks <VOL>"):
        run().awaitTermination()
    write_csv(feed / "c.csv", CANDLE_HEADER, ["AAA,1,20180130"])
    with pytest.raises(StreamingQueryException, match="c.csv: AAA,1,20180130"):
        run().awaitTermination()


def test_merged_archive_holds_every_line_once(spark, workdir, lake, monkeypatch):
    feed = workdir / "feed"
    archive = lambda: drain(start_raw_archive(spark, str(feed), lake, TICKS, available_now=True, max_files_per_trigger=1))
    held = lambda: sorted((tuple(row) for row in read_raw_zone(spark, lake, TICKS).collect()), key=repr)
    files = lambda: len(read_raw_zone(spark, lake, TICKS).inputFiles())
    write_csv(workdir / "bulk" / "t.csv", TICK_HEADER, TICK_LINES)
    import_raw(spark, str(workdir / "bulk"), lake, TICKS)
    for i, line in enumerate([*TICK_LINES, 'x"y ,, 20250203,090000, 1 ,7']):
        write_csv(feed / f"{i}.csv", TICK_HEADER, [line, line])
    archive()
    before, many = held(), files()
    assert len(before) == 17

    def stop(*_, **__):
        raise RuntimeError("lost")

    for step in ("write_vendor_csv", "fs.touch"):  # an interruption before and after the merged files are complete
        with monkeypatch.context() as patched:
            patched.setattr(f"pricelake.sources.raw_zone.{step}", stop)
            with pytest.raises(RuntimeError, match="lost"):
                compact_raw_archive(spark, lake, TICKS)
        assert held() == before
    reading = read_raw_zone(spark, lake, TICKS)
    assert compact_raw_archive(spark, lake, TICKS) == 5
    assert held() == before and reading.count() == 17 and files() < many
    assert compact_raw_archive(spark, lake, TICKS) == 0 and held() == before
    assert len(replaced_folders(spark, lake, TICKS)) == 5

    for i in range(3):
        write_csv(feed / f"later{i}.csv", TICK_HEADER, TICK_LINES[:1])
    archive()
    assert len(held()) == 20
    assert compact_raw_archive(spark, lake, TICKS) == 3 and len(held()) == 20
    with pytest.raises(ArchiveCheckpointError, match="fresh checkpoint"):
        start_raw_archive(spark, str(feed), lake, TICKS, checkpoint=str(workdir / "other"), available_now=True)


def tick_rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_view_appender_equals_rebuild_after_a_crash(spark, workdir, lake, monkeypatch):
    write_csv(workdir / "bulk" / "t.csv", TICK_HEADER, TICK_LINES[:2])
    import_raw(spark, str(workdir / "bulk"), lake, TICKS)
    batch.build_ticks_view(spark, lake)
    feed = workdir / "feed"
    run = lambda **options: start_view_appender(spark, str(feed), lake, TICKS, available_now=True, **options)
    write_csv(feed / "a.csv", TICK_HEADER, TICK_LINES[2:4])
    drain(run())
    write_csv(feed / "b.csv", TICK_HEADER, TICK_LINES[4:])

    def append_and_crash(lake, layout):
        def append(rows, batch_id):
            monkeypatch.setattr(tables, "APPENDED", "not.shown")
            batch_appender(lake, layout)(rows, batch_id)
            raise RuntimeError("lost after the rows were written")
        return append

    with monkeypatch.context() as patched:
        patched.setattr(view_append, "batch_appender", append_and_crash)
        with pytest.raises(StreamingQueryException, match="lost after"):
            run().awaitTermination()
    monkeypatch.undo()
    assert batch.view(spark, lake, TICKS).count() == 4  # what was being appended isn't shown
    drain(run())
    drain(run())
    appended = tick_rows(batch.view(spark, lake, TICKS))
    with pytest.raises(ViewCheckpointError, match="fresh checkpoint"):
        run(checkpoint=str(workdir / "other"))

    write_csv(workdir / "bulk" / "all.csv", TICK_HEADER, TICK_LINES[2:])
    import_raw(spark, str(workdir / "bulk"), lake, TICKS)
    assert appended == tick_rows(batch.build_ticks_view(spark, lake)) and len(appended) == len(TICK_LINES)


def test_both_archives_resume(spark, workdir, lake):
    feeds = {"candles": (CANDLES, CANDLE_HEADER, CANDLE_LINES), "ticks": (TICKS, TICK_HEADER, TICK_LINES)}
    for part in (slice(0, 2), slice(2, None)):
        for entity, (_, header, lines) in feeds.items():
            write_csv(workdir / entity / f"{part.start}.csv", header, lines[part])
        for query in ingest_raw_streams(spark, lake, str(workdir / "candles"), str(workdir / "ticks"), available_now=True).values():
            drain(query)
    for entity, (layout, _, lines) in feeds.items():
        assert sorted(",".join(row) for row in read_lake_csv(spark, lake.stream_dir(entity), layout).collect()) == sorted(lines)


def test_replayed_batches_add_nothing(spark, workdir, lake):
    from pricelake.streaming.archive import batch_archiver

    raw = spark.createDataFrame([tuple(line.split(",")) for line in TICK_LINES], TICKS.raw_schema)
    archive = batch_archiver(lake, TICKS)
    archive(raw, 0)
    archive(raw, 0)  # Spark replays an unfinished batch with the same id and files
    assert read_lake_csv(spark, lake.stream_dir("ticks"), TICKS).count() == len(TICK_LINES)

    write_csv(workdir / "bulk" / "t.csv", TICK_HEADER, TICK_LINES[:1])
    import_raw(spark, str(workdir / "bulk"), lake, TICKS)
    base = batch.build_ticks_view(spark, lake).count()  # the import plus the archived batch
    assert base == 1 + len(TICK_LINES)
    append = batch_appender(lake, TICKS)
    append(raw, 0)
    append(raw, 0)
    append(raw.limit(2), 1)
    assert batch.view(spark, lake, TICKS).count() == base + len(TICK_LINES) + 2


def test_many_small_files_are_looked_up_by_a_few_tasks(spark, tmp_path):
    few = 4 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(fs.LISTING_TASKS)
    try:
        for found, left in ((10_000, few), (3, 3)):
            spark.conf.set(fs.LISTING_TASKS, found)
            vendor_csv_stream(spark, str(tmp_path), TICKS)
            assert int(spark.conf.get(fs.LISTING_TASKS)) == left
    finally:
        spark.conf.set(fs.LISTING_TASKS, before)
