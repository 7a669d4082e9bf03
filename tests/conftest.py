import os
from contextlib import ExitStack

import pytest

from pickpost.session import build_session
from pickpost.storage import files
from tests.support import TINY_LIMITS, Stopped, configured
from tests.tables import generate_edge_case_tables, write_tables

# Thousands of tiny jobs run faster without the optimising JIT compiler, and with a single class loader.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC and with DST to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("pickpost tests", settings | FAST_STARTUP_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def tiny_limits(configure):
    configure(TINY_LIMITS)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request):
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame a test writes, including scratch tables."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a one-time failure just before a job publishes a path containing all given substrings."""
    original_move = files.move

    def inject_failure(*substrings: str) -> None:
        def failing_move(spark, source, target):
            if all(substring in target for substring in substrings):
                monkeypatch.setattr(files, "move", original_move)
                raise Stopped(target)
            original_move(spark, source, target)

        monkeypatch.setattr(files, "move", failing_move)

    return inject_failure
