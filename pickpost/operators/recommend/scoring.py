"""Per-item scoring: all user scores, top users and score percentiles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpost.functions.blocks import (
    lists_to_matrix,
    score_keys,
    to_lists,
    top_k_columns,
)
from pickpost.functions.expressions import hash_bucket, score_key
from pickpost.operators.matrix.items import Block, ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.ranking import top_n
from pickpost.operators.sizing import repartition_for_fanout

# Number of evenly spaced quantiles in a summary of user scores. Building a summary, and each merge
# except the last, adds less than 0.25 percentage points of rank error.
SUMMARY_POINTS = 400

# Number of scores a task sorts at a time, and number of summaries combined per merge.
SUMMARY_BLOCK_CELLS = 4 << 20
SUMMARIES_PER_MERGE = 4_000


def score_all(model: ItemMatrix, matrix: RatingMatrix) -> DataFrame:
    """Score every user-item pair."""

    def score_block(block: Block) -> pa.RecordBatch:
        first_item = np.full(len(block.rows), block.first, np.int32)
        columns = {
            "user_id": block.rows["user_id"],
            "first": first_item,
            "scores": to_lists(block.scores()),
        }
        return pa.record_batch(columns)

    schema = f"user_id {matrix.user_type}, first int, scores array<double>"
    users = repartition_for_fanout(matrix.vectors, "user_id", growth=model.size)
    user_scores = model.apply(users, lambda blocks: map(score_block, blocks), schema)
    cells = user_scores.selectExpr(
        "user_id", "first", "posexplode(scores) AS (place, score)"
    )
    return matrix.catalogue.label(
        cells.selectExpr("user_id", "first + place AS item", "score")
    )


def audience(model: ItemMatrix, matrix: RatingMatrix, count: int = 100) -> DataFrame:
    """Return the users with the highest positive scores for each item, excluding those who rated it.

    Each task keeps only its local top k, so at most ``count`` rows per item and task are shuffled.
    Users are processed in id order to break ties deterministically.
    """

    def select_top_users(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        users = scores = None
        for block in blocks:
            new_scores = np.where(block.holds(), 0, block.scores()).T
            top_indices = top_k_columns(score_keys(new_scores), count)
            new_users = block.rows["user_id"].to_numpy(zero_copy_only=False)[
                top_indices
            ]
            new_scores = np.take_along_axis(new_scores, top_indices, axis=1)
            if users is not None:
                new_users, new_scores = np.hstack([users, new_users]), np.hstack(
                    [scores, new_scores]
                )
            top_indices = top_k_columns(score_keys(new_scores), count)
            users, scores = (
                np.take_along_axis(array, top_indices, axis=1)
                for array in (new_users, new_scores)
            )
        if users is not None:
            is_positive = score_keys(scores) > 0
            items = np.repeat(block.items, is_positive.sum(axis=1))
            user_ids = pa.array(users[is_positive], block.rows["user_id"].type)
            yield pa.record_batch(
                {"item": items, "user_id": user_ids, "score": scores[is_positive]}
            )

    schema = f"item int, user_id {matrix.user_type}, score double"
    candidates = model.apply(
        matrix.vectors, select_top_users, schema, order=["user_id"]
    )
    ranked = top_n(
        candidates, ["item"], [f"{score_key('score')} DESC", "user_id"], count
    )
    return matrix.catalogue.label(ranked.select("item", "rank", "user_id", "score"))


def score_cutoffs(
    model: ItemMatrix, matrix: RatingMatrix, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Approximate each item's score percentiles, at or less than one percentage point above the target.

    Each block of users is reduced to a quantile summary of evenly spaced order statistics. Summaries
    are merged by tree aggregation, which bounds the number per task regardless of the user count.
    Users are sorted so that a retried task forms the same blocks.
    """

    def summarize_block(block: Block) -> pa.RecordBatch:
        scores = np.sort(np.ascontiguousarray(block.scores().T))
        num_users = len(block.rows)
        quantiles = scores[
            :, -(-np.arange(1, SUMMARY_POINTS + 1) * num_users // SUMMARY_POINTS) - 1
        ]
        columns = {
            "item": block.items,
            "users": np.full(len(quantiles), num_users),
            "points": to_lists(quantiles),
        }
        return pa.record_batch(
            columns
            | {"first_user": pa.repeat(block.rows["user_id"][0], len(quantiles))}
        )

    summaries = model.apply(
        matrix.vectors,
        lambda blocks: map(summarize_block, blocks),
        f"item int, users bigint, points array<double>, first_user {matrix.user_type}",
        order=["user_id"],
        block_cells=SUMMARY_BLOCK_CELLS,
    )
    batch_size = int(
        matrix.spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    summaries_per_item = matrix.moments.users // max(
        1, min(batch_size, SUMMARY_BLOCK_CELLS // max(1, model.size))
    )
    while True:
        summaries_per_item = summaries_per_item // SUMMARIES_PER_MERGE + 1
        groups = summaries.groupBy(
            "item", F.expr(hash_bucket(summaries_per_item, "first_user"))
        )
        summaries = groups.applyInArrow(_merge_summaries, summaries.schema)
        if summaries_per_item == 1:
            break
    percentile_rows = summaries.withColumn(
        "percentile", F.explode(F.lit(list(percentiles)))
    )
    cutoff_expr = f"points[percentile * {SUMMARY_POINTS // 100} - 1] AS cutoff"
    return matrix.catalogue.label(
        percentile_rows.selectExpr("item", "percentile", cutoff_expr)
    )


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    """Merge quantile summaries into one, weighting each point by its summary's user count."""
    points = lists_to_matrix(summaries["points"], SUMMARY_POINTS).ravel()
    user_counts = summaries["users"].to_numpy()
    order = np.argsort(points)
    cumulative_weights = np.cumsum(np.repeat(user_counts, SUMMARY_POINTS)[order])
    quantile_indices = order[
        np.searchsorted(
            cumulative_weights, np.arange(1, SUMMARY_POINTS + 1) * user_counts.sum()
        )
    ]
    return pa.table(
        {
            "item": summaries["item"][:1],
            "users": [user_counts.sum()],
            "points": [points[quantile_indices]],
            "first_user": summaries["first_user"].sort()[:1],
        }
    )
