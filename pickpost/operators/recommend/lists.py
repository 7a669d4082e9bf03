"""Top-N recommendation lists. A user's score for item i is the sum over j of model(i, j) * rating(j).

Tasks multiply blocks of users by the model and keep only each user's top items, so the full
user-item score matrix is never stored or shuffled. Each list is one row: a ``user_id``, item
indices in ``items`` and their ``scores``, in descending score order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.blocks import (
    split_row_blocks,
    score_keys,
    to_list_array,
    top_k_columns,
    top_items_by_votes,
    to_coo,
)
from pickpost.functions.expressions import collect_sorted_list, score_key
from pickpost.functions.frames import aggregate
from pickpost.operators.joins import lookup
from pickpost.operators.matrix.items import Block, ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.ranking import top_n
from pickpost.operators.sizing import repartition_for_fanout
from pickpost.sources.catalogue import Catalogue, with_item_values

# Default number of recommendations per user.
LIST_LENGTH = 100

LIST_COLUMNS = "items array<int>, scores array<double>"


class DetailColumn(NamedTuple):
    """An extra value of the given SQL ``type`` for each recommended item.

    ``compute`` takes a block and its selected column indices, and returns the values in row-major order.
    """

    type: str
    compute: Callable[[Block, np.ndarray], pa.Array]


def recommend_top_items(
    model: ItemMatrix,
    vectors: DataFrame,
    count: int = LIST_LENGTH,
    *,
    exclude: Callable[[Block], np.ndarray] | None = None,
    tie_rank: np.ndarray | None = None,
    detail: DetailColumn | None = None,
    carry: Sequence[str] = ("user_id",),
    tasks: int | None = None,
) -> DataFrame:
    """Return each user's top ``count`` items, passing through the ``carry`` columns of ``vectors``.

    ``exclude`` returns a mask of items to omit. Ties are broken by ``tie_rank`` (one value per item)
    if given, otherwise by item index. ``detail`` adds a ``details`` array column. ``tasks`` sets the
    number of scoring tasks, which is derived from the output size by default.
    """

    def rank_block(block: Block) -> pa.RecordBatch:
        scores = block.scores()
        sort_keys = score_keys(scores)
        if exclude:
            sort_keys[exclude(block)] = -np.inf
        tie_order = np.argsort(
            block.items if tie_rank is None else tie_rank[block.items]
        )
        columns = tie_order[
            top_k_columns(
                sort_keys if tie_rank is None else sort_keys[:, tie_order], count
            )
        ]
        eligible = np.take_along_axis(sort_keys, columns, axis=1) > -np.inf
        recs = {
            "items": block.items[columns[eligible]],
            "scores": np.take_along_axis(scores, columns, 1)[eligible],
        }
        if detail:
            recs["details"] = detail.compute(block, columns).filter(eligible.ravel())
        lists = {
            name: to_list_array(values, eligible.sum(axis=1))
            for name, values in recs.items()
        }
        return pa.record_batch({name: block.rows[name] for name in carry} | lists)

    types = dict(vectors.dtypes)
    fields = [*(f"{name} {types[name]}" for name in carry), LIST_COLUMNS]
    fields += [f"details array<{detail.type}>"] if detail else []
    users = (
        vectors if tasks else repartition_for_fanout(vectors, "user_id", growth=count)
    )
    lists = model.apply(
        users, lambda blocks: map(rank_block, blocks), ", ".join(fields), tasks=tasks
    )
    return (
        _merge_panel_lists(lists, carry, tie_rank, count) if model.is_split else lists
    )


def unrated_lists(
    model: ItemMatrix, matrix: RatingMatrix, count: int = 10
) -> DataFrame:
    """Return each user's top unrated items. Ties are broken by popularity, which helps cold-start users."""
    popularity_rank = np.argsort(matrix.moments.by_popularity)
    return recommend_top_items(
        model, matrix.vectors, count, exclude=Block.holds, tie_rank=popularity_rank
    )


def neighbour_picks(
    neighbours: DataFrame, matrix: RatingMatrix, count: int = 10
) -> DataFrame:
    """Recommend unrated items, scored using only the top-k ``neighbours`` of each item the user rated."""
    if matrix.catalogue.bounded:
        return lists_to_ranked_rows(
            _top_k_with_broadcast(neighbours.toArrow(), matrix, count), matrix.catalogue
        )
    ratings = matrix.cells().toDF("user_id", "i", "rating")
    votes = lookup(ratings, neighbours, ["i"]).selectExpr(
        "user_id", "j AS item", "value * rating AS vote"
    )
    exclusions = ratings.selectExpr("user_id", "i AS item", "double('-inf') AS vote")
    scores = aggregate(
        votes.union(exclusions), ["user_id", "item"], "sum(vote) AS score"
    )
    order_by = [f"{score_key('score')} DESC", "item"]
    recs = top_n(scores.filter("score > double('-inf')"), ["user_id"], order_by, count)
    return matrix.catalogue.label(recs.select("user_id", "rank", "item", "score"))


def explode_list_positions(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per ``item``, with ``place`` as its 0-based index into the other arrays."""
    return lists.selectExpr("*", "posexplode(items) AS (place, item)")


def lists_to_ranked_rows(lists: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Convert lists to rows of ``user_id``, 1-based ``rank``, ``item_id`` and ``score``."""
    recs = explode_list_positions(lists).selectExpr(
        "user_id", "place + 1L AS rank", "item", "scores[place] AS score"
    )
    return catalogue.label(recs)


def recommend(
    model: ItemMatrix, matrix: RatingMatrix, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top items as rows, rated or not. Users with no ratings get the first items by id."""
    return lists_to_ranked_rows(
        recommend_top_items(model, matrix.vectors, count), matrix.catalogue
    )


def _merge_panel_lists(
    lists: DataFrame, carry: Sequence[str], tie_rank: np.ndarray | None, count: int
) -> DataFrame:
    """Merge the per-panel lists of a split model into one list per user."""
    array_cols = [name for name in lists.columns if name not in carry]
    recs = lists.selectExpr(*carry, f"inline(arrays_zip({', '.join(array_cols)}))")
    recs, tie_col = (
        (recs, "items")
        if tie_rank is None
        else (with_item_values(recs, "items", tie=tie_rank), "tie")
    )
    ranked = top_n(recs, ["user_id"], [f"{score_key('scores')} DESC", tie_col], count)
    return aggregate(
        ranked,
        carry,
        *(f"{collect_sorted_list(name, by='rank')} AS {name}" for name in array_cols),
    )


def _top_k_with_broadcast(
    neighbours: pa.Table, matrix: RatingMatrix, count: int
) -> DataFrame:
    num_items = matrix.width
    max_rank = neighbours["rank"].to_numpy().max(initial=0)
    indices = neighbours["i"].to_numpy(), neighbours["rank"].to_numpy()
    # Rank 0 and unused ranks are zero-weight self-links. They score -inf, which excludes rated items.
    targets = np.tile(np.arange(num_items)[:, None], max_rank + 1)
    weights = np.zeros(targets.shape)
    targets[indices], weights[indices] = (
        neighbours["j"].to_numpy(),
        neighbours["value"].to_numpy(),
    )
    neighbours_broadcast = matrix.spark.sparkContext.broadcast((targets, weights))

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_row_blocks(batches, num_items):
            rows, items, ratings = to_coo(block["entries"])
            candidates, similarities = (
                table[items] for table in neighbours_broadcast.value
            )
            votes = np.where(similarities > 0, similarities * ratings[:, None], -np.inf)
            user_indices = np.repeat(rows, max_rank + 1)
            lists = top_items_by_votes(
                len(block), user_indices, candidates.ravel(), votes.ravel(), count
            )
            yield pa.record_batch({"user_id": block["user_id"], **lists})

    return matrix.vectors.mapInArrow(
        score_partition, f"user_id {matrix.user_type}, {LIST_COLUMNS}"
    )
