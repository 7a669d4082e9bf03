"""Last-write-wins deduplication and upserts, independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pickpost.functions.expressions import struct
from pickpost.functions.frames import aggregate


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls lowest.

    The remaining columns break ties, so the result does not depend on row order. Partial
    aggregation means each task shuffles one row per key, however many versions the key has.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = aggregate(df, keys, f"max({struct(*version_cols, *other_cols)}) AS _row")
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def get_rows_to_upsert(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming rows that are inserts or updates, with any existing row as ``stored``.

    An update must be strictly newer than the stored row, which makes the merge idempotent.
    """
    existing = stored.selectExpr(*keys, "struct(*) AS stored")
    joined = get_latest_rows(incoming, keys, version_cols).join(
        existing, list(keys), "left"
    )
    stored_version = struct(*(f"stored.{name}" for name in version_cols))
    return joined.filter(
        f"stored.{keys[0]} IS NULL OR {struct(*version_cols)} > {stored_version}"
    )
