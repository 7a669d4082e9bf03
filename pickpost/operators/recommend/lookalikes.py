"""User similarity search and user-based collaborative filtering."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pickpost.functions.blocks import (
    densify,
    split_row_blocks,
    group_sorted_batches,
    to_list_array,
    top_k_columns,
    top_items_by_votes,
    normalize_rows,
    to_coo,
)
from pickpost.functions.frames import aggregate, union_all, with_columns_evaluated_once
from pickpost.operators.joins import lookup
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.ranking import add_global_index
from pickpost.operators.recommend.lists import LIST_COLUMNS

# Number of top-rated items in a user's blocking key (signature).
SIGNATURE_ITEMS = 5


def similar_users(
    matrix: RatingMatrix, count: int = 10, keys_per_user: int = 3, window: int = 384
) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity of positive ratings. Similarities are exact.

    Uses sorted-neighbourhood blocking. Each user gets up to ``keys_per_user`` blocking keys, each
    starting with a different top-rated item followed by their other top items. The sorted keys are
    split into windows of ``window`` rows, and users are compared within each window. The more users
    share an item, the more additional items the users in a window have in common.

    Windows have a fixed size, so the cost is linear even if every user rated the same item. They
    are assigned from a global index, so they do not depend on the partitioning.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _nearest(pa.Table.from_batches(group), count)
            for _, group in group_sorted_batches(batches, "window")
        )

    items_by_rating = "sort_array(arrays_zip(entries.value, entries.item), false).item"
    users = with_columns_evaluated_once(
        matrix.vectors, best=f"slice({items_by_rating}, 1, {SIGNATURE_ITEMS})"
    )
    exploded = users.selectExpr(
        "*", f"explode(slice(best, 1, {keys_per_user})) AS lead"
    )
    signatures = exploded.selectExpr(
        "array_join(CAST(array_union(array(lead), best) AS array<string>), ' ') AS signature",
        "entries",
        "user_id",
    )
    indexed, num_rows = add_global_index(signatures, signatures.columns, "place")
    windows = indexed.selectExpr(
        "*", f"least(place DIV {window}, {max(num_rows // window - 1, 0)}) AS window"
    )
    sorted_windows = windows.repartition("window").sortWithinPartitions("place")
    schema = f"user_id {matrix.user_type}, found array<struct<cosine: double, id: {matrix.user_type}>>"
    candidates = sorted_windows.drop("signature").mapInArrow(search_partition, schema)

    # Merge and deduplicate each user's short candidate lists, as a neighbour can match on several keys.
    merged = aggregate(
        candidates,
        ["user_id"],
        "sort_array(flatten(collect_list(found)), false) AS found",
    )
    arrays = with_columns_evaluated_once(merged, ids="found.id", cosines="found.cosine")
    neighbours = arrays.selectExpr(
        "*", f"posexplode(slice(array_distinct(ids), 1, {count})) AS (place, id)"
    )
    cosine_expr = "element_at(cosines, int(array_position(ids, id))) AS cosine"
    return neighbours.selectExpr(
        "user_id", "place + 1L AS rank", "id AS neighbour_id", cosine_expr
    )


def recommend_from_users(
    matrix: RatingMatrix, neighbours: DataFrame, count: int = 10
) -> DataFrame:
    """Return each user's top-k ``neighbours`` and the unrated ``item_ids`` recommended from their ratings.

    An item's score is the sum of the neighbours' positive ratings, weighted by cosine similarity.
    """
    width = matrix.width

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_row_blocks(batches, width):
            voters = pc.list_flatten(block["voters"])
            voter_indices, items, ratings = to_coo(voters.field("entries"))
            user_indices = pc.list_parent_indices(block["voters"]).to_numpy()[
                voter_indices
            ]
            votes = voters.field("weight").to_numpy()[voter_indices] * ratings
            lists = top_items_by_votes(len(block), user_indices, items, votes, count)
            yield pa.record_batch(
                {
                    "user_id": block["user_id"],
                    "neighbours": block["neighbours"],
                    **lists,
                }
            )

    neighbour_ratings = lookup(
        neighbours, matrix.vectors.toDF("neighbour_id", "entries"), ["neighbour_id"]
    )
    neighbourhoods = aggregate(
        union_all(neighbour_ratings, matrix.vectors),
        ["user_id"],
        "sort_array(collect_list(neighbour_id)) AS neighbours",
        # Weight the user's own ratings by -inf to exclude items they already rated.
        "collect_list(struct(coalesce(cosine, double('-inf')) AS weight, entries)) AS voters",
    )
    schema = f"user_id {matrix.user_type}, neighbours array<{matrix.user_type}>, {LIST_COLUMNS}"
    lists = neighbourhoods.mapInArrow(score_partition, schema)
    labelled = matrix.catalogue.label_lists(lists.drop("scores"), "items", ["user_id"])
    return labelled.withColumnRenamed("items", "item_ids")


def identical_users(matrix: RatingMatrix) -> DataFrame:
    """Find groups of users with identical non-zero ratings, each identified by its smallest user id."""
    raters = matrix.vectors.filter("size(entries) > 0")
    groups = aggregate(
        raters, ["entries"], "min(user_id) AS group_id", "count(*) AS group_size"
    )
    members = lookup(raters, groups.filter("group_size > 1"), ["entries"])
    return members.selectExpr(
        "user_id", "group_id", "group_size", "bigint(size(entries)) AS ratings"
    )


def _nearest(window: pa.Table, count: int) -> pa.RecordBatch:
    """Return each distinct user's nearest neighbours in a window, keeping only positive cosine similarities."""
    ids = window["user_id"].unique()
    entries = window["entries"].take(pc.index_in(ids, window["user_id"]))
    vectors = normalize_rows(densify(entries)[1])
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    top_indices = top_k_columns(np.ceil(cosines * 1e9), count)
    scores = np.minimum(np.take_along_axis(cosines, top_indices, axis=1), 1.0)
    neighbours = pa.StructArray.from_arrays(
        [scores[scores > 0], ids.take(top_indices[scores > 0])], ["cosine", "id"]
    )
    return pa.record_batch(
        {"user_id": ids, "found": to_list_array(neighbours, (scores > 0).sum(axis=1))}
    )
