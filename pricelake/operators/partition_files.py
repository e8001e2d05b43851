"""Writing a table's many partitions as Parquet files on a local or mounted disk.

Spark's own writer goes through Hadoop's file system there, which starts a
``chmod`` process for every folder, file and checksum file it makes.  A table
with a partition per asset and day has few rows in each, so that would be most
of the work.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The folder name of a null or empty value, and the characters that folder names
# hold as %XX, both as Spark and Hive read them back.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = {code: f"%{code:02X}" for code in (*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^"))}
ROW_GROUP = 1 << 17


def _runs(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
    """Split a batch, sorted by its first ``keys`` columns, wherever one of them changes."""
    columns = batch.columns[:keys]
    changed = reduce(pc.or_, (pc.not_equal(column[1:], column[:-1]) for column in columns))
    bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
    rows = batch.select(range(keys, batch.num_columns))
    for start, end in zip(bounds, bounds[1:]):
        yield tuple(column[start].as_py() for column in columns), rows.slice(start, end - start)


def _row_groups(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for piece in pieces:
        held.append(piece)
        rows += len(piece)
        if rows >= ROW_GROUP:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _file_writer(root: str, partitions: tuple[str, ...]):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Named after the task's place, so a task that runs again replaces its files.
        name, files = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet", 0
        runs = (run for batch in batches if len(batch) for run in _runs(batch, len(partitions)))
        for values, pieces in groupby(runs, itemgetter(0)):
            folder = os.path.join(root, *(f"{key}={value.translate(ESCAPED)}" for key, value in zip(partitions, values)))
            os.makedirs(folder, exist_ok=True)
            unfinished, out = os.path.join(folder, f".{uuid.uuid4().hex}"), None  # hidden from readers
            for rows in _row_groups(piece for _, piece in pieces):
                out = out or pq.ParquetWriter(unfinished, rows.schema, store_schema=False)
                out.write_table(rows)
            out.close()
            os.replace(unfinished, os.path.join(folder, name))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def write_partition_files(rows: DataFrame, folder: str, partitions: tuple[str, ...]) -> None:
    """Write ``rows`` to partition folders under the local path ``folder``, one file per task and partition.

    Each task's rows must be sorted by ``partitions`` first; files keep their
    order.  ``folder`` must be open to all executors and hold no other files of
    these partitions.
    """
    values = [F.coalesce(F.nullif(F.col(key).cast("string"), F.lit("")), F.lit(NO_VALUE)).alias(f"_{key}") for key in partitions]
    others = [name for name in rows.columns if name not in partitions]
    rows.select(*values, *others).mapInArrow(_file_writer(folder, partitions), "files long").agg(F.sum("files")).collect()
