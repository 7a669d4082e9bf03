"""Recommendation explanations: "because you rated ..."."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.blocks import pack, score_keys, pack_sort_keys, to_coo
from pickpost.operators.matrix.items import Block, ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.lists import (
    DetailColumn,
    explode_list_positions,
    recommend_top_items,
)

# Marks an entry as already selected. Sorts after every packed sort key.
_SELECTED_SENTINEL = 3 << 61


def explain(
    model: ItemMatrix, matrix: RatingMatrix, count: int = 10, num_reasons: int = 3
) -> DataFrame:
    """Return the rated items that contribute most to the score of each recommendation.

    The scoring task already has both the ratings and the model, so no join is needed.
    """
    detail = DetailColumn(
        "array<struct<item: int, contribution: double>>",
        lambda block, columns: _top_contributions(block, columns, num_reasons),
    )
    lists = recommend_top_items(
        model, matrix.vectors.filter("size(entries) > 0"), count, detail=detail
    )
    exploded = explode_list_positions(lists).selectExpr(
        "user_id",
        "item",
        "scores[place] AS score",
        "posexplode(details[place]) AS (position, reason)",
    )
    explanations = exploded.selectExpr(
        "user_id",
        "item",
        "position + 1L AS reason_rank",
        "reason.item AS reason_item",
        "reason.contribution",
        "score",
    )
    return matrix.catalogue.label(
        explanations, item="item_id", reason_item="reason_item_id"
    )


def _top_contributions(block: Block, columns: np.ndarray, count: int) -> pa.ListArray:
    """Return the largest contributions to each recommendation's score. Every user must have an entry."""
    users, items, ratings = to_coo(block.rows["entries"])
    contributions = block.panel[items[:, None], columns[users]] * ratings[:, None] + 0.0
    index_bits = len(users).bit_length()
    lengths = np.bincount(users)
    sort_keys = pack_sort_keys(
        score_keys(contributions), np.arange(len(users))[:, None], index_bits
    )

    selected = []
    for _ in range(count):
        entry_indices = np.minimum.reduceat(sort_keys, lengths.cumsum() - lengths) & (
            (1 << index_bits) - 1
        )
        np.put_along_axis(
            sort_keys, entry_indices, _SELECTED_SENTINEL | entry_indices, axis=0
        )
        selected.append(entry_indices)

    entry_indices = np.stack(selected, axis=2).reshape(columns.size, count)
    rec_indices = np.tile(np.arange(columns.shape[1]), len(columns))[:, None]
    is_valid = np.arange(count) < np.repeat(lengths, columns.shape[1])[:, None]
    return pack(
        is_valid,
        item=items[entry_indices],
        contribution=contributions[entry_indices, rec_indices],
    )
