"""The live feed folder as a Structured Streaming source of raw vendor rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricelake.functions.cells import csv_cells
from pricelake.sources import fs
from pricelake.sources.csv_files import TREE_OPTIONS
from pricelake.sources.vendor import VendorLayout

# Files older than this, against the newest one seen, are never read, and their
# names are forgotten.  So the default covers any file: a vendor's copy may keep
# the modification time of the original.
DEFAULT_MAX_FILE_AGE = "36500d"


def vendor_csv_stream(
    spark: SparkSession, path: str, layout: VendorLayout,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    with_landing: bool = False,
) -> DataFrame:
    """Stream the rows of every headered vendor file under ``path``, present or future.

    Columns are found by header name in every file, whatever their order, quotes
    and further columns.  A file whose first line lacks a vendor column stops the
    stream with its name, as does a line with another number of cells than its
    header.  The raw columns are declared, so an empty folder starts without error.

    A file is taken in one piece, so it must fit into a task's memory and stay
    under 2 GB; feed files hold minutes or hours of trading.

    Files are found at any depth.  The file source remembers the paths it has
    read, so a file delivered again under the same name is not read again, and a
    file is read whatever its modification time.  The list of read paths grows
    with the feed; a ``max_file_age`` bounds it for feeds whose files are known
    to carry their delivery time.  ``max_files_per_trigger`` limits each
    micro-batch.  ``with_landing`` adds ``landed_at``, the file's modification
    time as a zone-less UTC time.
    """
    fs.bound_listing_tasks(spark)
    reader = spark.readStream.options(**TREE_OPTIONS).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landed_at = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros("_metadata.file_modification_time") / F.lit(1_000_000).cast("decimal(7,0)"))
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), landed_at.alias("landed_at"), F.split("value", r"\r?\n").alias("lines"))
    header = csv_cells(F.element_at("lines", 1))
    missing = F.array_except(F.array(*map(F.lit, layout.header)), header)
    lacks = F.raise_error(F.concat("path", F.lit(" lacks "), F.array_join(missing, ", ")))
    headed = files.where(F.element_at("lines", 1) != "").withColumn("header", F.when(F.size(missing) == 0, header).otherwise(lacks))
    lines = F.filter(F.slice("lines", 2, F.size("lines")), lambda line: line != "")
    rows = headed.select("path", "landed_at", "header", F.explode(lines).alias("line"))
    cells = csv_cells(F.col("line"))
    odd = F.raise_error(F.concat(F.lit("not as many cells as the header of "), "path", F.lit(": "), "line"))
    whole = rows.select("landed_at", "header", F.when(F.size(cells) == F.size("header"), cells).otherwise(odd).alias("cells"))
    place = lambda name: F.array_position("header", name).cast("int") - 1
    columns = [F.get("cells", place(name)).alias(column) for name, column in zip(layout.header, layout.columns)]
    return whole.select(*columns, *["landed_at"] * with_landing)


def with_trigger(writer: DataStreamWriter, processing_time: str | None, available_now: bool) -> DataStreamWriter:
    """``available_now`` drains what is there and stops; otherwise a fixed interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer
