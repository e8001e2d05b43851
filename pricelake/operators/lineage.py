"""Materialising an intermediate result that several later jobs read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured on the session (``spark.checkpoint.dir``,
    a shared folder on a cluster) this is a reliable checkpoint: later jobs read
    the written files and survive the loss of any executor without recomputing
    the plan.  Without one the rows are kept in memory and on local disk, and a
    lost block is recomputed from the plan, which every caller here tolerates
    because their plans are deterministic.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
