"""Batch reads and writes of vendor CSV files, and the bulk import into the lake.

Raw frames are all-string: no type is ever inferred (a time ``090000`` stays
``090000``), no blank is trimmed, case and Unicode are kept, and an empty cell
is null.  Columns are found by their header name.

Reads are plain ``spark.read.csv`` scans: they split and parallelise like any
file scan, and a bulk import is a scan followed by a write, with no shuffle.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricelake.lake import Lake
from pricelake.operators.lineage import materialize
from pricelake.sources import fs
from pricelake.sources.vendor import VendorLayout

# Reading: header line per file, everything as text, each file's header checked
# against the schema, malformed lines (wrong cell count) fail the read.
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Writing: a header per file and cells exactly as they are (Spark's writer would
# otherwise strip blanks around values).
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Recursive lake reads: every *.csv file at any depth, nothing else.
TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _header_cells(line: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([line])))


def _as_pattern(path: str) -> str:
    """The path of one file as a reader takes it: decoded, and no character of it a wildcard."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(path))


def _file_headers(spark: SparkSession, paths: list[str], layout: VendorLayout, recursive: bool) -> DataFrame:
    """``path, header`` (first line) of every file with a line; fails if one lacks a vendor column."""
    reader = spark.read.options(**TREE_OPTIONS) if recursive else spark.read
    lines = (
        reader.text(paths)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
        .where("start = 0")  # one task reads this part of the file, from its first line on
        .withColumn("line", F.monotonically_increasing_id())
    )
    # Lines that could be no header share one group per file, so the scan keeps
    # a number or two per file and sorts nothing.
    could_be = F.when(F.col("value").contains("<"), F.col("value"))
    first_lines = (
        lines.groupBy("path", could_be.alias("header")).agg(F.min("line").alias("line"))
        .groupBy("path").agg(F.coalesce(F.min_by("header", "line"), F.lit("")).alias("header"))
    )
    headers = materialize(first_lines)
    cells = F.split(F.translate("header", '"', ""), ",")
    missing = F.array_except(F.array(*map(F.lit, layout.header)), cells)
    bad = headers.select("path", missing.alias("missing")).where(F.size("missing") > 0).sort("path").take(5)
    if bad:
        files = "; ".join(f"{row.path} lacks {', '.join(row.missing)}" for row in bad)
        raise ValueError(f"vendor {layout.entity} files without a full header: {files}")
    return headers


def read_vendor_csv(
    spark: SparkSession, paths: str | Sequence[str], layout: VendorLayout, recursive: bool = False,
) -> DataFrame:
    """Read headered vendor files from folders or ``*.csv`` globs, all columns as text.

    Columns are matched by header name in every file, whatever their order,
    quotes and further columns.  A file whose first line does not name all
    vendor columns fails the read with its path, so no line is left out and no
    cell lands in a wrong column.  An empty folder gives an empty frame.

    One text scan finds the headers; the files of each distinct header are then
    read together.
    """
    paths = _as_list(paths)
    headers = _file_headers(spark, paths, layout, recursive)
    distinct = [row.header for row in headers.select("header").distinct().collect()]
    parts = []
    for header in distinct:
        schema = StructType([StructField(cell, StringType(), True) for cell in _header_cells(header)])
        reader = spark.read.options(**READ_OPTIONS).schema(schema)
        if len(distinct) == 1:
            reader = reader.options(**TREE_OPTIONS) if recursive else reader
            files = paths
        else:  # as many paths as a file index holds
            files = [_as_pattern(row.path) for row in headers.where(F.col("header") == header).select("path").collect()]
        parts.append(layout.from_file_columns(reader.csv(files)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], layout.raw_schema)


def read_lake_csv(spark: SparkSession, paths: str | Sequence[str], layout: VendorLayout) -> DataFrame:
    """Read every ``*.csv`` file under one or more lake folders, at any depth, as raw text.

    Lake files are written by :func:`write_vendor_csv`, always in vendor order,
    so the schema is declared rather than inferred: an empty or missing-batch
    folder reads as empty, as does a folder that does not exist yet, and a file
    whose header is not exactly the vendor header fails the read.
    """
    there = [path for path in _as_list(paths) if "*" in path or fs.exists(spark, path)]
    if not there:
        return spark.createDataFrame([], layout.raw_schema)
    return layout.from_file_columns(
        spark.read.options(**READ_OPTIONS).options(**TREE_OPTIONS)
        .schema(layout.file_schema)
        .csv(there)
    )


def write_vendor_csv(raw: DataFrame, path: str, layout: VendorLayout, mode: str) -> None:
    """Write a raw frame as headered vendor CSV files, cells unchanged."""
    layout.to_file_columns(raw).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def import_raw(
    spark: SparkSession, sources: str | Sequence[str], lake: Lake, layout: VendorLayout,
    recursive: bool = False,
) -> DataFrame:
    """Copy vendor files into the raw zone's import folder and read it back.

    The import folder is replaced as a whole, so importing the same files again
    gives the same rows, not twice as many; streamed batch folders beside it are
    never touched.  ``recursive`` also reads ``*.csv`` files in subfolders.  The
    import folder is always written in vendor column order.
    """
    raw = read_vendor_csv(spark, sources, layout, recursive=recursive)
    write_vendor_csv(raw, lake.import_dir(layout.entity), layout, mode="overwrite")
    return read_lake_csv(spark, lake.import_dir(layout.entity), layout)
