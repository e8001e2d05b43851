"""Batch views: typed tables partitioned by asset and day in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.operators.partition_files import write_partition_files
from pricelake.sources import fs

PARTITION_COLUMNS = ("assetCode", "date")
# The outer partition: which feed batch appended a row, or that a rebuild wrote it.
BATCH = "appendedBatch"
REBUILT = -1
# The table property that names the last complete batch.
APPENDED = "pricelake.appended"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, lake: Lake) -> None:
    """Create the lake's database if it is absent, located inside the lake."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{lake.database}` "
        f"LOCATION {_sql_string(lake.warehouse_dir + '/' + lake.database + '.db')}"
    )


def _table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _fresh_name(table: str) -> str:
    return table.removesuffix("`") + "_next`" if table.endswith("`") else table + "_next"


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Give a complete new version the table's name if a replacement stopped just before that."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(_fresh_name(table)):
        spark.sql(f"ALTER TABLE {_fresh_name(table)} RENAME TO {table}")


def _writer(rows: DataFrame, partitions: tuple[str, ...]) -> DataFrameWriter:
    return rows.write.mode("overwrite").partitionBy(*partitions).format("parquet").option("partitionOverwriteMode", "static")


def _save_partitions(rows: DataFrame, table: str, folder: str, partitions: tuple[str, ...]) -> None:
    """Save ``rows`` as a new table whose partitions lie in the local ``folder``, replacing what is there."""
    spark = rows.sparkSession
    _writer(rows.limit(0), partitions).save(f"file://{folder}")  # clears the folder
    write_partition_files(rows, folder, partitions)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION {_sql_string(folder)}")
    fs.bound_listing_tasks(spark)
    spark.catalog.recoverPartitions(table)


def replace_table(rows: DataFrame, table: str, path: str, partitions: tuple[str, ...] = ()) -> None:
    """Replace ``table`` as a whole with ``rows``, written as they are.

    The new version is written to the one of two folders under ``path`` that the
    table does not use, under a second table name, and takes the table's name
    once it is complete.  So a build that fails leaves the table as it was, and
    a reader of the old version finishes undisturbed.  The old version's files
    stay until the next build reuses their folder.
    """
    spark = rows.sparkSession
    finish_replacement(spark, table)
    fresh = _fresh_name(table)
    exists = spark.catalog.tableExists(table)
    folder = "b" if exists and _location(spark, table).rstrip("/").endswith("/a") else "a"
    spark.sql(f"DROP TABLE IF EXISTS {fresh}")
    local = fs.local_path(spark, f"{path}/{folder}")
    if partitions and local:
        _save_partitions(rows, fresh, local, partitions)
    else:
        _writer(rows, partitions).option("path", f"{path}/{folder}").saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    finish_replacement(spark, table)


def write_partitioned_table(df: DataFrame, table: str, path: str) -> None:
    """Replace ``table`` as a whole with ``df``, partitioned by asset and day.

    The rows are rebalanced on ``(assetCode, date)`` so that each asset-day is
    normally written by one task into one file, while adaptive execution splits
    an oversized (hot) asset-day over several tasks instead of letting one task
    take it all.  Each task sorts its rows by asset, day and time, so every file
    of a partition is ordered by ``datetime``.
    """
    ready = (
        df.withColumn(BATCH, F.lit(REBUILT).cast("long"))
        .hint("rebalance", *PARTITION_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS, "datetime")
    )
    replace_table(ready, table, path, (BATCH, *PARTITION_COLUMNS))


def last_appended_batch(spark: SparkSession, table: str) -> int:
    """The last feed batch that the table shows, -1 if none."""
    return int(_table_properties(spark, table).get(APPENDED, REBUILT))


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add a feed batch to ``table``, or write it anew if an earlier try was cut off.

    Each batch has partitions of its own, which a repeated write replaces.
    Readers see the batch once the table names it as its last one.
    """
    spark = rows.sparkSession
    columns = [name for name in spark.table(table).columns if name not in (BATCH, *PARTITION_COLUMNS)]
    ready = rows.select(*columns, *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "datetime")
    partition = ", ".join([f"{BATCH}={int(batch_id)}", *PARTITION_COLUMNS])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT * FROM {{ready}}", ready=ready)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{APPENDED}'='{int(batch_id)}')")


def scan_table(spark: SparkSession, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a view back through the catalog: its entity columns and ``date``.

    Partition values come back with the table's own types (a code ``012345``
    stays text), never re-inferred from folder names.  Batches that are still
    being appended are left out.
    """
    finish_replacement(spark, table)
    fs.bound_listing_tasks(spark)
    return spark.table(table).where(F.col(BATCH) <= last_appended_batch(spark, table)).select(*columns, "date")


def scan_newest(spark: SparkSession, table: str, columns: tuple[str, ...]) -> DataFrame:
    """As :func:`scan_table`, but a batch replaces the asset-days that it holds instead of adding to them."""
    finish_replacement(spark, table)
    fs.bound_listing_tasks(spark)
    last = last_appended_batch(spark, table)
    if last == REBUILT:
        return scan_table(spark, table, columns)
    shown = spark.table(table).where(F.col(BATCH) <= last)
    newest = shown.where(F.col(BATCH) > REBUILT).groupBy(*PARTITION_COLUMNS).agg(F.max(BATCH).alias("newest"))
    current = shown.join(newest, list(PARTITION_COLUMNS), "left").where(F.col(BATCH) == F.coalesce("newest", F.lit(REBUILT)))
    return current.select(*columns, "date")


def lookup(view: DataFrame, asset: str | None, day, columns: tuple[str, ...]) -> DataFrame:
    """Rows of one asset on one calendar day, compared as values, never as SQL text.

    Both keys are partition columns, so the scan reads only that asset-day's
    folder.  A null ``asset`` matches nothing.
    """
    return view.where(
        (F.col("assetCode") == F.lit(asset)) & (F.col("date") == F.lit(day).cast("date"))
    ).select(*columns)
