from pathlib import Path
from threading import Barrier

import pytest

from pickpost.concurrency import alongside
from pickpost.storage.scratch import scratch_path, scratch_scope
from tests.support import Stopped


def test_steps_run_concurrently_with_caller(spark):
    barrier = Barrier(3, timeout=60)
    with alongside(spark, barrier.wait, barrier.wait) as futures:
        caller_index = barrier.wait()
    assert {caller_index, *(future.result() for future in futures)} == {0, 1, 2}


def test_step_exception_propagates_to_caller(spark):
    def fail():
        raise Stopped

    with pytest.raises(Stopped), alongside(spark, fail):
        pass


def test_steps_inherit_local_properties_and_scratch_scope(spark):
    def step() -> tuple[str, Path]:
        scratch_dir = Path(scratch_path(spark, "step"))
        scratch_dir.mkdir()
        return spark.sparkContext.getLocalProperty("team"), scratch_dir

    spark.sparkContext.setLocalProperty("team", "mail")
    with scratch_scope(), alongside(spark, step) as (future,):
        spark.sparkContext.setLocalProperty("team", None)
    team, scratch_dir = future.result()
    assert team == "mail" and not scratch_dir.exists()
