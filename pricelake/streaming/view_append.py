"""Keep a batch view current by appending parsed feed lines as files arrive.

Instead of rebuilding the whole table, each micro-batch of the feed is parsed
exactly as the batch layer parses the raw zone, dated, and appended into the
table's asset-day partitions.  After the feed is drained the table equals a
rebuild over the bulk and feed lines together.

Each batch is written to partitions of its own and shown when complete (see
:func:`pricelake.operators.tables.append_batch`).  A batch that Spark replays
after a failure replaces its own rows, so stops and restarts neither lose nor
repeat lines, and readers never see part of a batch.

A rebuild replaces the view by what the raw zone holds and so drops appended
batches that are not archived there.  Stop the appender, let the archive catch
up with it, rebuild, and restart the appender from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.lake import Lake
from pricelake.operators.parse import parse, with_trade_date
from pricelake.operators.tables import append_batch, last_appended_batch
from pricelake.sources import fs
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout
from pricelake.streaming.feeds import DEFAULT_MAX_FILE_AGE, vendor_csv_stream, with_trigger


class ViewCheckpointError(RuntimeError):
    """The appender's checkpoint does not match the view's content."""


def batch_appender(lake: Lake, layout: VendorLayout) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: parse, date and append a batch into the view; safe to repeat."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(with_trade_date(parse(batch, layout)), lake.table(layout.entity), batch_id)

    return append


def start_view_appender(
    spark: SparkSession, feed_path: str, lake: Lake, layout: VendorLayout,
    checkpoint: str | None = None, processing_time: str | None = None,
    available_now: bool = False, max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> StreamingQuery:
    """Append the feed into the entity's existing view as files arrive.

    A fresh checkpoint is refused while the view holds appended batches, as it
    would read the feed a second time.
    """
    checkpoint = checkpoint or lake.checkpoint_dir(f"view_{layout.entity}")
    table = lake.table(layout.entity)
    if last_appended_batch(spark, table) >= 0 and not fs.has_data_files(spark, checkpoint + "/offsets"):
        raise ViewCheckpointError(f"refusing a fresh checkpoint {checkpoint}: {table} already holds appended batches")
    writer = (
        vendor_csv_stream(spark, feed_path, layout, max_files_per_trigger, max_file_age)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_appender(lake, layout))
    )
    return with_trigger(writer, processing_time, available_now).start()


def start_candle_view_appender(spark: SparkSession, feed_path: str, lake: Lake, **kwargs) -> StreamingQuery:
    return start_view_appender(spark, feed_path, lake, CANDLES, **kwargs)


def start_tick_view_appender(spark: SparkSession, feed_path: str, lake: Lake, **kwargs) -> StreamingQuery:
    return start_view_appender(spark, feed_path, lake, TICKS, **kwargs)
