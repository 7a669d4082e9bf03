"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def alongside(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run the steps in background threads during the ``with`` block and wait for them on exit.

    One action can then use idle executors while another finishes a stage. The steps inherit the
    caller's job group and scratch scope, and their exceptions are re-raised after the block.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        yield futures
    for future in futures:
        future.result()
