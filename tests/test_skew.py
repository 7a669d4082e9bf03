"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pickpost import limits
from pickpost.operators.components import connected_components
from pickpost.operators.joins import (
    balanced_join,
    hot_key_filter,
    lookup,
    make_semi_join_filter,
)
from pickpost.operators.ranking import add_global_index, with_running_total, top_n
from pickpost.operators.sizing import min_tasks, repartition_for_fanout, max_tasks
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def large(configure):
    """Simulate large inputs: disable broadcast joins and partition coalescing, and lower the rows per task."""
    configure(
        {
            limits.BROADCAST_BYTES: 0,
            limits.ROWS_PER_TASK: 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which about two thirds of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id % 50) AS key", "id"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "left_rows, right_rows", [(300, 300), (30_000, 2), (2, 30_000)]
)
def test_balanced_join_distributes_hot_key_across_partitions(
    spark, large, left_rows, right_rows
):
    left_df = create_skewed_df(spark, left_rows)
    right_df = create_skewed_df(spark, right_rows).withColumnRenamed("id", "other")
    baseline_df = left_df.join(right_df, "key")
    balanced_df = balanced_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(
        balanced_df.select(baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)
    assert (
        max_partition_fraction(baseline_df) > 0.9
        and max_partition_fraction(balanced_df) < 0.3
    )


@pytest.mark.parametrize("keys, rows", [(1, 6_000), (40, 24_000)])
def test_small_input_with_high_fanout_is_distributed_under_default_limits(
    spark, keys, rows
):
    df = spark.range(rows, numPartitions=1).selectExpr(f"id % {keys} AS key", "id")
    assert (
        max_partition_fraction(balanced_join(df, df.toDF("key", "other"), ["key"]))
        < 0.55
    )


@pytest.mark.parametrize("other_type", ["bigint", "double", "string"])
def test_join_key_type_coercion_matches_native_join(spark, large, other_type):
    left_df = create_skewed_df(spark, 90).selectExpr("int(key) AS key", "id")
    right_df = create_skewed_df(spark, 60).selectExpr(
        f"CAST(key AS {other_type}) AS key", "id AS other"
    )
    expected = collect_sorted_rows(left_df.join(right_df, "key").drop("key"))
    for join_fn in (lookup, balanced_join):
        assert (
            collect_sorted_rows(join_fn(left_df, right_df, ["key"]).drop("key"))
            == expected
        )
    matched_df = left_df.transform(make_semi_join_filter(right_df, ["key"]))
    assert (
        matched_df.dtypes == left_df.dtypes
        and matched_df.count() == left_df.join(right_df, "key", "left_semi").count()
    )


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (10_000, False)])
def test_join_side_derived_from_small_source_is_broadcast_only_within_size_limit(
    spark, large, configure, text_length, broadcast
):
    configure({limits.BROADCAST_BYTES: 10_000})
    right_df = spark.range(50).selectExpr(
        "id AS key", f"repeat('x', {text_length}) AS text"
    )
    joined_df = balanced_join(create_skewed_df(spark, 3_000), right_df, ["key"])
    assert joined_df.count() == 3_000
    assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == broadcast


def test_lookup_on_aggregated_table_allows_aqe_skew_join(spark, large, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = create_skewed_df(spark, 30_000)
    result_df = lookup(df, df.groupBy("key").count(), ["key"], "left")
    result_df = result_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    assert len(result_df.collect()) == 50
    assert "skew=true" in get_physical_plan(result_df)


def test_running_totals_for_hot_keys_match_window_sum(spark, large):
    df = create_skewed_df(spark, 3_000).unionByName(
        spark.range(900).selectExpr("NULL AS key", "id")
    )
    order_by = [F.desc(F.col("id") % 7), "id"]
    weight = F.col("id") % 5
    expected_df = df.withColumn(
        "total", F.sum(weight).over(Window.partitionBy("key").orderBy(*order_by))
    )
    is_hot = hot_key_filter(df, ["key"])
    actual_df = with_running_total(
        df, ["key"], ["id % 7 DESC", "id"], "id % 5", "total", is_hot
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(actual_df.filter("key = 0 AND total >= 0")) < 0.6


def test_partition_count_scales_with_fanout(spark):
    def count_partitions(num_users: int, fanout: int) -> int:
        grouped_df = spark.range(num_users).groupBy("id").count()
        return (
            repartition_for_fanout(grouped_df, "id", fanout)
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    assert count_partitions(1_000, fanout=10) == min_tasks(spark)
    assert count_partitions(1_000, fanout=10**9) == max_tasks(spark)


def test_global_index_is_contiguous_across_partitions(spark, large):
    indexed_df, row_count = add_global_index(spark.range(1_000), ["id DESC"], "place")
    assert row_count == 1_000 and collect_sorted_rows(indexed_df) == [
        (i, 999 - i) for i in range(1_000)
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n(create_skewed_df(spark, 100), ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("in_memory", [0, 40, 10_000])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, configure, in_memory
):
    configure({limits.ROWS_PER_TASK: in_memory})
    chain = random.Random(3).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(200, 400)),
        (500, 500),
        (400, 200),
    ]
    nodes_df = spark.createDataFrame(
        [(node,) for node in [*chain, *range(200, 401), 500, 501]], "node long"
    )
    components_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, -50, 200) for node in range(-50, 150)),
        *((node, 200, 201) for node in range(200, 401)),
        (500, 500, 1),
        (501, 501, 1),
    ]
