"""Joins that handle data skew, where one key accounts for a large share of the rows."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pickpost import limits
from pickpost.functions.expressions import hash_bucket, explode_buckets, fingerprint
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.sizing import is_small, max_tasks, shuffle_partitions

# Maximum number of hot keys to split. Any other key accounts for under 1/10,000 of the work.
MAX_HOT_KEYS = 10_000

# Keys that produce less than this fraction of a task's row budget have negligible fan-out.
LIGHT_KEY_FRACTION = 0.001

# Maximum number of rows per skewed key in a broadcast table.
MAX_FAN_OUT = 16

# Estimated size of a key of a few short strings in a broadcast hash table.
KEY_BYTES = 256


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if both sides were shuffled for this join, which is not
    the case for a table just grouped by the same keys. Adding the key hash to the join forces that
    shuffle and lets the join sort by a number instead of comparing strings. Keys with mismatched
    types are returned in the wider type.
    """
    rows, table = _with_common_types(rows, table, keys)
    return (
        _with_key_hash(rows, keys)
        .join(_with_key_hash(table, keys), ["_key", *keys], how)
        .drop("_key")
    )


def make_semi_join_filter(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the keys present in ``rows``.

    Broadcasting the keys is allowed only if a row count confirms they are few. Spark estimates rows
    exploded from arrays or lines at a fraction of the source file size, regardless of their number.
    """
    distinct_keys, max_broadcast_rows = (
        rows.select(*keys).distinct(),
        limits.BROADCAST_BYTES.of(rows.sparkSession) // KEY_BYTES,
    )
    if rows.select(F.lit(1)).limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        distinct_keys = distinct_keys.hint("merge")

    def filter_by_keys(table: DataFrame) -> DataFrame:
        original_columns = [
            F.col(field.name).cast(field.dataType) for field in table.schema
        ]
        return lookup(table, distinct_keys, keys, "left_semi").select(*original_columns)

    return filter_by_keys


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partners: str | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    A key with few input rows can still produce many output rows, which AQE does not detect. Rows
    are therefore counted per key first, even for small inputs, and each skewed key is salted on
    both sides: a row is hashed to one of its own side's salts and replicated across the other
    side's, so each pair is joined exactly once.

    ``partners`` optionally names a left column that already holds the key's right row count. A large
    left side is not shuffled if the right side is measured to be small enough to broadcast and has
    low fan-out for every skewed key.
    """
    left, right = _with_common_types(left, right, keys)
    skewed_keys = _find_skewed_keys(_count_rows_per_key(left, right, keys, partners))
    if (
        all(key.right_rows <= MAX_FAN_OUT for key in skewed_keys)
        and not is_small(left)
        and _can_broadcast(right)
    ):
        return left.join(F.broadcast(right), list(keys))
    if not skewed_keys:
        return lookup(left, right, keys)
    salt_factors = _compute_salt_factors(left.sparkSession, skewed_keys)
    salted_keys = ["_key", *keys, "_left", "_right"]

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_factor, other_factor = (
            f"coalesce({side}_parts, 1)" for side in (this_side, other_side)
        )
        return (
            _with_key_hash(rows, keys)
            .join(F.broadcast(salt_factors), "_key", "left")
            .selectExpr(
                "_key",
                *rows.columns,
                f"{hash_bucket(this_factor, *rows.columns)} AS _{this_side}",
                f"{explode_buckets(other_factor)} AS _{other_side}",
            )
            .repartition(shuffle_partitions(rows.sparkSession), *salted_keys)
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("_key", "_left", "_right")


def hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys with too many rows for one task, or None if there are none."""
    return hot_key_filter_from_counts(
        aggregate(rows, keys, "count(*) AS size"), keys, "size"
    )


def hot_key_filter_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> str | None:
    """Like :func:`hot_key_filter`, but use the precomputed row counts in ``count_column``."""
    hot_keys = _with_key_hash(
        key_counts.filter(
            f"{count_column} > {limits.ROWS_PER_TASK.of(key_counts.sparkSession)}"
        ),
        keys,
    )
    hash_literals = [
        f"{row['_key']}L"
        for row in hot_keys.orderBy(F.desc(count_column)).take(MAX_HOT_KEYS)
    ]
    return (
        f"{fingerprint(*keys)} IN ({', '.join(hash_literals)})"
        if hash_literals
        else None
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"{fingerprint(*keys)} AS _key")


def _with_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys to the common types a plain join would use, so equal values have equal hashes."""
    mismatched_keys = [
        key for key in keys if dict(left.dtypes)[key] != dict(right.dtypes)[key]
    ]
    if not mismatched_keys:
        return left, right
    common_schema = (
        left.select(*mismatched_keys).union(right.select(*mismatched_keys)).schema
    )
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _can_broadcast(rows: DataFrame) -> bool:
    """Return whether the sources are small and the rows' uncompressed size is within the broadcast limit."""
    if not is_small(rows):
        return False
    size_bytes = (
        rows.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return size_bytes <= limits.BROADCAST_BYTES.of(rows.sparkSession)


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partners: str | None
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each ``_key``."""
    if partners:
        count_exprs = ["count(*) AS left_rows", f"max({partners}) AS right_rows"]
        return aggregate(_with_key_hash(left, keys), ["_key"], *count_exprs)
    sides = {"left": left, "right": right}
    key_expr = f"{fingerprint(*keys)} AS _key"
    tagged_keys = union_all(
        *(
            rows.selectExpr(key_expr, f"'{name}' AS side")
            for name, rows in sides.items()
        )
    )
    return aggregate(
        tagged_keys,
        ["_key"],
        *(f"count_if(side = '{name}') AS {name}_rows" for name in sides),
    )


def _find_skewed_keys(key_counts: DataFrame) -> list[Row]:
    """Return the keys with the most output ``pairs``, or an empty list if they all fit in one task."""
    rows_per_task = limits.ROWS_PER_TASK.of(key_counts.sparkSession)
    pair_counts = key_counts.selectExpr("*", "double(left_rows) * right_rows AS pairs")
    skewed_keys = (
        pair_counts.filter(f"pairs > {LIGHT_KEY_FRACTION * rows_per_task}")
        .orderBy(F.desc("pairs"))
        .take(MAX_HOT_KEYS)
    )
    return skewed_keys if sum(key.pairs for key in skewed_keys) > rows_per_task else []


def _compute_salt_factors(spark: SparkSession, skewed_keys: list[Row]) -> DataFrame:
    """Compute the number of salt buckets on each side of the join for each skewed key."""
    rows_per_task = limits.ROWS_PER_TASK.of(spark)
    max_splits = max_tasks(spark)
    salt_factors = []
    for row in skewed_keys:
        num_splits = min(math.ceil(row.pairs / rows_per_task), max_splits)
        left_parts = min(
            max(round(math.sqrt(num_splits * row.left_rows / row.right_rows)), 1),
            num_splits,
        )
        salt_factors.append(
            {
                "_key": row["_key"],
                "left_parts": left_parts,
                "right_parts": math.ceil(num_splits / left_parts),
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(salt_factors),
        "_key bigint, left_parts int, right_parts int",
    )
