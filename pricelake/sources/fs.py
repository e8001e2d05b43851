"""Small file-system checks through Hadoop's FileSystem API, so they work on any
store Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bound_listing_tasks(spark: SparkSession) -> None:
    """Let the session look up many files or partitions with a few tasks per core.

    Otherwise Spark starts up to 10,000 tasks for it, which take longer to start
    than to run.  A smaller number set by the user stays.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _resolve(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file that is not hidden (``_*``, ``.*``)."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it does not exist."""
    fs, jpath = _resolve(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included), replacing any old one."""
    fs, jpath = _resolve(spark, path)
    fs.create(jpath, True).close()


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, jpath = _resolve(spark, path)
    return str(fs.makeQualified(jpath).toString())


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system takes it, or None if it lies on another store than a disk."""
    full = qualified(spark, path)
    return "/" + full.removeprefix("file:").lstrip("/") if full.startswith("file:") else None
