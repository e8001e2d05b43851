"""Ingestion: archive arriving feed files into the raw zone, exactly once.

Each micro-batch is written as headered vendor CSV into its own folder,
``<raw>/<entity>/stream/<batchId>/``, replacing that folder.  Spark replays a
batch after a failure with the same id and the same files, so a replay rewrites
the same folder with the same rows: nothing is lost or doubled across stops
and restarts.  The checkpoint must live outside the raw zone, and a fresh
checkpoint is refused while the archive already holds batches (it would start
numbering at 0 again and read every file a second time).

Folders pile up with every trigger; merge them from time to time with
:func:`pricelake.sources.raw_zone.compact_raw_archive`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.lake import Lake
from pricelake.sources import fs
from pricelake.sources.csv_files import write_vendor_csv
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout
from pricelake.streaming.feeds import DEFAULT_MAX_FILE_AGE, vendor_csv_stream, with_trigger

DEFAULT_TRIGGER = "5 seconds"


class ArchiveCheckpointError(RuntimeError):
    """The archive's checkpoint does not match the archive's content."""


def _check_checkpoint(spark: SparkSession, lake: Lake, layout: VendorLayout, checkpoint: str) -> None:
    raw = fs.qualified(spark, lake.raw_dir(layout.entity)).rstrip("/") + "/"
    if (fs.qualified(spark, checkpoint).rstrip("/") + "/").startswith(raw):
        raise ArchiveCheckpointError(f"checkpoint {checkpoint} lies inside the raw zone {raw}")
    fresh = not fs.has_data_files(spark, checkpoint + "/offsets")
    if fresh and any(fs.has_data_files(spark, folder) for folder in (lake.stream_dir(layout.entity), lake.merged_dir(layout.entity))):
        raise ArchiveCheckpointError(
            f"refusing a fresh checkpoint {checkpoint}: the archive "
            f"{lake.stream_dir(layout.entity)} already holds batches"
        )


def batch_archiver(lake: Lake, layout: VendorLayout) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: write the batch's raw rows to ``stream/<batchId>/``.

    Running it again for the same batch id rewrites the same folder with the
    same rows, which is what makes a replay after a failure harmless.
    """
    stream_dir = lake.stream_dir(layout.entity)

    def persist(batch: DataFrame, batch_id: int) -> None:
        write_vendor_csv(batch, f"{stream_dir}/{batch_id}", layout, mode="overwrite")

    return persist


def start_raw_archive(
    spark: SparkSession, feed_path: str, lake: Lake, layout: VendorLayout,
    checkpoint: str | None = None,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> StreamingQuery:
    """Start archiving ``feed_path`` into the entity's raw zone; returns the query."""
    checkpoint = checkpoint or lake.checkpoint_dir(f"archive_{layout.entity}")
    _check_checkpoint(spark, lake, layout, checkpoint)
    writer = (
        vendor_csv_stream(spark, feed_path, layout, max_files_per_trigger, max_file_age)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_archiver(lake, layout))
    )
    return with_trigger(writer, processing_time, available_now).start()


def start_candle_archive(spark: SparkSession, feed_path: str, lake: Lake, **kwargs) -> StreamingQuery:
    return start_raw_archive(spark, feed_path, lake, CANDLES, **kwargs)


def start_tick_archive(spark: SparkSession, feed_path: str, lake: Lake, **kwargs) -> StreamingQuery:
    return start_raw_archive(spark, feed_path, lake, TICKS, **kwargs)


def ingest_raw_streams(
    spark: SparkSession, lake: Lake, candle_feed: str, tick_feed: str,
    processing_time: str | None = DEFAULT_TRIGGER, available_now: bool = False,
) -> dict[str, StreamingQuery]:
    """Run the candle and tick archives side by side, each with its own checkpoint."""
    return {
        CANDLES.entity: start_candle_archive(
            spark, candle_feed, lake, processing_time=processing_time, available_now=available_now
        ),
        TICKS.entity: start_tick_archive(
            spark, tick_feed, lake, processing_time=processing_time, available_now=available_now
        ),
    }
