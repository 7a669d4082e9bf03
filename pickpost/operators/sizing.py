"""Estimate DataFrame sizes without running a job, and choose partition counts from the estimates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpost import limits

# Maximum number of tasks for a small input.
MAX_SMALL_TASKS = 32

# Target number of bytes read or written per task.
TASK_BYTES = 128 << 20


def source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files and local data, or a huge value if unknown.

    Spark's estimate for the DataFrame itself is unreliable after any join, filter or explode.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the source data fits within the broadcast threshold. Join output may still be large."""
    return source_bytes(df) <= limits.BROADCAST_BYTES.of(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_tasks(spark: SparkSession) -> int:
    """Return the minimum task count: one per core, capped at ``MAX_SMALL_TASKS``."""
    return min(spark.sparkContext.defaultParallelism, MAX_SMALL_TASKS)


def max_tasks(spark: SparkSession) -> int:
    """Return the task count beyond which more parallelism has no benefit."""
    return 4 * shuffle_partitions(spark)


def repartition_for_fanout(df: DataFrame, key: str, growth: int) -> DataFrame:
    """Repartition by a unique key ahead of a step that expands each row into about ``growth`` rows.

    Spark sizes tasks by their input, so a few tasks would otherwise write all the output. The key is
    hashed because Spark skips a repartition on a key that the data was just grouped by.
    """
    spark = df.sparkSession
    input_tasks = source_bytes(df) / TASK_BYTES
    num_tasks = max(
        min_tasks(spark), min(math.ceil(input_tasks * growth), max_tasks(spark))
    )
    return (
        df.repartition(num_tasks, F.xxhash64(key))
        if num_tasks > 2 * input_tasks
        else df
    )
