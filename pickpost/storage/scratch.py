"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pickpost.storage.files import WorkFolder

SHARED_FOLDER = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[WorkFolder] | None] = ContextVar("scratch_scope", default=None)

# Per-session stack of settings to restore, with one entry per active ``releasing_shuffles`` block.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickpost-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted when its scope or the application exits."""
    scratch_dir = WorkFolder(
        spark, _session_folder(spark, shared_folder(spark)), prefix
    )
    if (scope := _scope.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch paths on exit, so they do not accumulate in long-running streams."""
    scratch_dirs: list[WorkFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each action instead of waiting for garbage collection.

    Blocks may overlap across threads. The last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def materialize(
    df: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate lineage and give Spark size statistics."""
    spark = reader or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    session_dir = WorkFolder(spark, parent, "scratch")
    session_dir.remove_on_exit()
    return session_dir.path
