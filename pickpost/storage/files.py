"""Hadoop file system helpers and atomic publishing of job output."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pickpost.concurrency import alongside


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path`` via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that do not use Hadoop's default scheme and authority."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. ``target`` must not exist, but its parent directory must."""
    raise_if_exists(spark, target)
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class WorkFolder:
    """A uniquely named temporary directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path under ``parent`` and delete it on exit."""
    staging_dir = WorkFolder(spark, parent, "_staging")
    try:
        yield staging_dir.path
    finally:
        staging_dir.remove()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the block succeeds.

    Readers never see partial output, and an interrupted run is safe to retry.
    Raises FileExistsError before any work is done if ``path`` already exists.
    """
    raise_if_exists(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with staging(
        spark, fs.makeQualified(hadoop_path).getParent().toString()
    ) as staging_dir:
        yield staging_dir
        move(spark, staging_dir, path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Write new Parquet tables concurrently to ``folder/<name>``."""
    first_write, *other_writes = (
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    )
    with alongside(spark, *other_writes):
        first_write()


def publish_tables(spark: SparkSession, path: str, **tables: DataFrame) -> None:
    """Atomically publish a set of Parquet tables to ``path/<name>``."""
    with publishing(spark, path) as staging_dir:
        write_tables(spark, staging_dir, **tables)
