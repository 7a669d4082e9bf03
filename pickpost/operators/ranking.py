"""Skew-resistant top-N, global row numbering and running totals.

A sort order is a list of SQL expressions, each ascending unless it ends in `` DESC``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.expressions import struct
from pickpost.functions.frames import aggregate
from pickpost.storage.scratch import materialize


def top_n(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank``.

    Spark applies the window group limit in each task before the shuffle, which mitigates skew.
    """
    ranked = df.selectExpr(
        "*", f"bigint(row_number() OVER ({_window_spec(group_by, order_by)})) AS rank"
    )
    return ranked.filter(f"rank <= {count}")


def add_global_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global index using per-partition offsets. Return the result and its row count."""
    sort_cols = _sort_columns(order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    stats = (
        aggregate(partitioned, ["_slice"], "count(*) AS size", "min(_id) AS first")
        .toArrow()
        .sort_by("_slice")
    )
    row_counts = stats["size"].to_numpy()
    offsets = row_counts.cumsum() - row_counts - stats["first"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": stats["_slice"], "_shift": offsets})
    )
    joined = partitioned.join(F.broadcast(offsets_df), "_slice")
    return joined.selectExpr(*df.columns, f"_id + _shift AS {output_col}"), int(
        row_counts.sum()
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    output_col: str,
    is_hot: str | None,
) -> DataFrame:
    """Add the running sum of ``weight`` in each group; a weight of 1 ranks the rows.

    Groups matching ``is_hot`` (see :func:`pickpost.operators.joins.hot_key_filter`) are range
    partitioned. Each partition is summed independently, then offset by the total of those before it.
    """

    def running_sum_expr(*partition_by: str) -> str:
        return f"sum({weight}) OVER ({_window_spec(partition_by, order_by)} ROWS UNBOUNDED PRECEDING)"

    if is_hot is None:
        return df.selectExpr("*", f"{running_sum_expr(*group_by)} AS {output_col}")

    partitioned = df.filter(is_hot).repartitionByRange(
        *group_by, *_sort_columns(order_by)
    )
    slices = materialize(partitioned.selectExpr("*", "spark_partition_id() AS _slice"))
    slices = slices.selectExpr("*", f"{struct(*group_by)} AS _group")
    # One row per hot group plus one per partition boundary, so it is safe to broadcast.
    offsets = aggregate(
        slices, ["_group", "_slice"], f"sum({weight}) AS total"
    ).selectExpr(
        "_group",
        "_slice",
        "sum(total) OVER (PARTITION BY _group ORDER BY _slice) - total AS _carried",
    )
    hot_df = slices.join(F.broadcast(offsets), ["_group", "_slice"])
    hot_df = hot_df.selectExpr(
        *df.columns,
        f"{running_sum_expr('_slice', *group_by)} + _carried AS {output_col}",
    )
    return with_running_total(
        df.filter(f"NOT ({is_hot})"), group_by, order_by, weight, output_col, None
    ).union(hot_df)


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    columns = [F.expr(term.removesuffix(" DESC")) for term in order_by]
    return [
        column.desc() if term.endswith(" DESC") else column
        for term, column in zip(order_by, columns)
    ]
