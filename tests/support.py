"""Test helpers for overriding Spark config, running reference SQL and comparing results."""

import contextlib
import io
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pickpost import limits

# Force the large-data code paths on small tables: hot key splitting, streamed digests, blocked models.
TINY_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.ROWS_PER_TASK: 10,
    limits.DIGEST_BYTES: 40_000,
    limits.PANEL_CELLS: 100,
    limits.HUB_RATINGS: 20,
    limits.ROW_DEPTH: 10,
}


class Stopped(Exception):
    """Simulates a job being killed externally."""


@contextlib.contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override session config. Settings are keyed by config key or limit object."""
    overrides = {
        getattr(setting, "key", setting): str(value)
        for setting, value in settings.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding error in doubles."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    order_by = ", ".join(f'"{name}"' for name in [*exact_columns, *actual.column_names])
    with duckdb.connect() as connection:
        left, right = (
            connection.from_arrow(t).order(order_by).to_arrow_table()
            for t in (actual, expected)
        )
    assert left.schema.types == right.schema.types
    for name in exact_columns:
        if not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in set(actual.column_names) - set(exact_columns):
        assert left[name].is_null().equals(right[name].is_null()), name
        np.testing.assert_allclose(
            left[name], right[name], rtol=1e-11, atol=1e-9, err_msg=name
        )


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(sql, tables_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]
