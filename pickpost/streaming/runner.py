"""Helpers for starting streaming queries and processing their micro-batches with batch code."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pickpost.sources.tables import stream_lines, stream_table
from pickpost.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    If ``every`` is set (such as ``"1 minute"``), the query keeps running at that interval.
    Otherwise, it processes all available files and stops.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def follow(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        return stream_table(spark, path, schema, self.files_per_batch)

    def follow_lines(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        return stream_lines(spark, path, schema, self.files_per_batch)

    def writer(self, stream_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    trigger_config: Pace,
    process_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, tag)`` for every micro-batch.

    A batch replayed after a restart has the same tag, so tagged table writes are idempotent.
    Each batch is materialized first. This runs stateful operators exactly once, even when a replay
    has nothing left to write, and lets Spark plan joins from the batch's actual size.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(batch_df, reader=spark), f"batch{batch_id}")

    return (
        trigger_config.writer(stream_df, f"{folder}/progress")
        .outputMode(mode)
        .foreachBatch(handle_batch)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
