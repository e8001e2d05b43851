"""Load vendor deliveries of any column order, line by line, and set bad lines aside.

Where a bulk import fails on the first malformed cell, this load types every
good line and says of every other one what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.cells import csv_cells
from pricelake.lake import Lake
from pricelake.operators.lineage import materialize
from pricelake.operators.parse import CANDLE_COLUMNS, first_bad_field, parse, typed_columns, with_trade_date
from pricelake.operators.tables import replace_table
from pricelake.plans.batch import write_view
from pricelake.plans.delivered import read_delivered
from pricelake.sources.vendor import CANDLES, TICKS

QUARANTINE = "quarantine"
REPORT = ("line_id", "file_name", "entity", "field")


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers, with its vendor cells as text and what is wrong with it.

    ``lines`` has ``line_id, file_name, text``.  A file's first line is its header
    if it names every tick column or every candle column, in any order; further
    columns are ignored.  ``entity`` tells which, null without a header.
    ``field`` is null for a good line, else ``header`` (the file has none),
    ``line`` (another number of cells than the header) or the first malformed column.
    """
    files = lines.groupBy("file_name").agg(F.min("line_id").alias("first_line"), csv_cells(F.min_by("text", "line_id")).alias("header"))
    entity = F.lit(None).cast("string")
    for layout in (CANDLES, TICKS):
        names = F.array(*map(F.lit, layout.header))
        entity = F.when(F.size(F.array_except(names, "header")) == 0, layout.entity).otherwise(entity)
    placed = lines.join(files.withColumn("entity", entity), "file_name").where("entity IS NULL OR line_id != first_line")
    split = placed.withColumn("cells", csv_cells(F.col("text")))
    columns = dict.fromkeys((*TICKS.columns, *CANDLES.columns))
    cell = lambda name: F.get("cells", (F.array_position("header", f"<{name.upper()}>") - 1).cast("int"))
    named = split.select("line_id", "file_name", "text", "entity", (F.size("cells") == F.size("header")).alias("whole"), *(cell(name).alias(name) for name in columns))
    field = (
        F.when(F.col("entity").isNull(), "header")
        .when(~F.col("whole"), "line")
        .when(F.col("entity") == TICKS.entity, first_bad_field(TICKS))
        .otherwise(first_bad_field(CANDLES))
    )
    return named.withColumn("field", field).drop("whole")


def load_deliveries(spark: SparkSession, lake: Lake, lines: DataFrame) -> DataFrame:
    """Replace the lake's typed tables with the good lines of ``lines`` and quarantine the others.

    Good lines go to the ``ticks`` and ``candles`` views, bad ones to the table
    ``quarantine`` with their file, text and reason.  Each table is replaced only
    once its new version is complete, so a failed load leaves readable tables.

    Returns a row per line other than headers: ``line_id, file_name, entity,
    field`` and the typed candle columns, null for quarantined lines.  A tick's
    price stands in all four price columns.
    """
    judged = materialize(judge_lines(lines))
    bad = judged.where("field IS NOT NULL")
    report = bad.select(*REPORT)
    for layout in (TICKS, CANDLES):
        good = judged.where(F.col("field").isNull() & (F.col("entity") == layout.entity))
        write_view(spark, lake, layout, with_trade_date(parse(good, layout)))
        typed = good.select(*REPORT, *typed_columns(layout))
        if layout is TICKS:
            typed = typed.withColumns({c: F.col("price") for c in ("open", "high", "low", "close")})
        report = report.unionByName(typed.select(*REPORT, *CANDLE_COLUMNS), allowMissingColumns=True)
    replace_table(bad.select(*REPORT, "text"), lake.table(QUARANTINE), lake.view_dir(QUARANTINE))
    return report


def load_mixed_deliveries(spark: SparkSession, lake: Lake, landing: str) -> DataFrame:
    """Load the table ``delivery_lines`` of a landing folder (see :func:`load_deliveries`)."""
    return load_deliveries(spark, lake, read_delivered(spark, landing, "delivery_lines"))
