"""The raw zone as its readers see it: imported files and every archived line once.

The archive stream leaves a folder per micro-batch.  :func:`compact_raw_archive`
merges them into few large files.  Which folders count is told by marks, empty
files in ``merged/_live/`` named after the batches that a merged folder holds
(``<first>-<last>-<run>``).  A merged folder counts from the moment its mark
exists, and from then on the batches it holds no longer do.  So the switch is
one step: an interrupted merge leaves a folder that nobody reads, and a reader
that began before the switch finishes on files that stay where they are.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelake.lake import Lake
from pricelake.sources import fs
from pricelake.sources.csv_files import read_lake_csv, write_vendor_csv
from pricelake.sources.vendor import VendorLayout

LIVE = "_live"


def _merged(spark: SparkSession, lake: Lake, entity: str) -> tuple[list[str], int]:
    """The merged folders that count, and the last batch that they hold (-1: none).

    Each continues where the one before it ended.  Should two merges have run at
    once, all readers follow the same one of them.
    """
    folder, last, live = lake.merged_dir(entity), -1, []
    marks = [(*map(int, name.split("-")[:2]), name) for name in fs.names(spark, f"{folder}/{LIVE}") if name[0].isdigit()]
    for first, end, name in sorted(marks):
        if first == last + 1:
            live.append(f"{folder}/{name}")
            last = end
    return live, last


def _batches(spark: SparkSession, lake: Lake, entity: str) -> list[int]:
    return sorted(int(name) for name in fs.names(spark, lake.stream_dir(entity)) if name.isdigit())


def archive_folders(spark: SparkSession, lake: Lake, layout: VendorLayout) -> list[str]:
    """The folders that together hold every archived line once."""
    stream = lake.stream_dir(layout.entity)
    live, last = _merged(spark, lake, layout.entity)
    if not live:
        return [stream]
    return live + [f"{stream}/{batch}" for batch in _batches(spark, lake, layout.entity) if batch > last]


def replaced_folders(spark: SparkSession, lake: Lake, layout: VendorLayout) -> list[str]:
    """Batch folders that merged ones stand for.  Nothing reads them any more, so storage rules may expire them."""
    _, last = _merged(spark, lake, layout.entity)
    return [f"{lake.stream_dir(layout.entity)}/{batch}" for batch in _batches(spark, lake, layout.entity) if batch <= last]


def read_archive(spark: SparkSession, lake: Lake, layout: VendorLayout) -> DataFrame:
    """Every line that the entity's archive stream has written, as raw text."""
    return read_lake_csv(spark, archive_folders(spark, lake, layout), layout)


def read_raw_zone(spark: SparkSession, lake: Lake, layout: VendorLayout) -> DataFrame:
    """The entity's whole raw zone: the import folder and every archived line."""
    return read_lake_csv(spark, [lake.import_dir(layout.entity), *archive_folders(spark, lake, layout)], layout)


def compact_raw_archive(spark: SparkSession, lake: Lake, layout: VendorLayout, file_bytes: int = 1 << 28) -> int:
    """Merge the batches archived since the last merge into files of about ``file_bytes``; returns how many.

    The archive stream may go on meanwhile.  Its newest batch is left for the
    next merge, as it may still be being written.  Cells, repeated lines and the
    import folder stay as they are.  Only what came since the last merge is read
    and written, so run it as often as small files would otherwise pile up.
    """
    _, last = _merged(spark, lake, layout.entity)
    batches = [batch for batch in _batches(spark, lake, layout.entity)[:-1] if batch > last]
    if len(batches) < 2:
        return 0
    rows = read_lake_csv(spark, [f"{lake.stream_dir(layout.entity)}/{batch}" for batch in batches], layout)
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    name = f"{last + 1}-{batches[-1]}-{uuid.uuid4().hex[:12]}"
    merged = lake.merged_dir(layout.entity)
    write_vendor_csv(rows.coalesce(math.ceil(size / file_bytes) or 1), f"{merged}/{name}", layout, mode="errorifexists")
    fs.touch(spark, f"{merged}/{LIVE}/{name}")
    return len(batches)
