"""Top-k recommendations and item neighbours from the correlation model, for any catalogue size.

A bounded catalogue uses the full item matrix. A larger one uses the sparse model, which returns
the same rows without enumerating item pairs that have no co-raters.
"""

from pyspark.sql import DataFrame

from pickpost.functions.expressions import collect_sorted_list
from pickpost.functions.frames import aggregate
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.lists import (
    LIST_LENGTH,
    lists_to_ranked_rows,
    recommend_top_items,
)
from pickpost.operators.recommend.similarity import correlation, top_neighbours
from pickpost.operators.sparse import lists as sparse
from pickpost.operators.sparse.model import SparseModel


def top_k_lists(
    matrix: RatingMatrix, count: int = LIST_LENGTH, num_tasks: int | None = None
) -> DataFrame:
    """Return the top ``items`` and ``scores`` per user of a materialized matrix, using ``num_tasks`` tasks."""
    if matrix.catalogue.bounded:
        return recommend_top_items(
            correlation(matrix), matrix.vectors, count, tasks=num_tasks
        )
    items = matrix.catalogue.items.selectExpr("item AS item_id")
    recommendations = sparse.recommend(
        *_ratings_and_users(matrix), items, count, num_tasks
    )
    items, scores = (
        collect_sorted_list(column, by="rank") for column in ("item_id", "score")
    )
    return aggregate(
        recommendations, ["user_id"], f"{items} AS items", f"{scores} AS scores"
    )


def top_k_items(
    matrix: RatingMatrix, count: int = LIST_LENGTH, num_tasks: int | None = None
) -> DataFrame:
    """Return :func:`top_k_lists` as rows of ``user_id``, ``rank``, ``item_id`` and ``score``."""
    return lists_to_ranked_rows(top_k_lists(matrix, count, num_tasks), matrix.catalogue)


def top_k_neighbours(matrix: RatingMatrix, count: int = 20) -> DataFrame:
    """Rank the top positively correlated neighbours ``j`` of each item ``i`` by correlation (``value``)."""
    if matrix.catalogue.bounded:
        return top_neighbours(correlation(matrix, for_positive=True), count)
    model = SparseModel.fit(*_ratings_and_users(matrix))
    return sparse.similar_items(model, count).toDF("i", "rank", "j", "value")


def similar_items(matrix: RatingMatrix, count: int = 20) -> DataFrame:
    """Return the most strongly correlated other items to show on each item's page."""
    pairs = top_k_neighbours(matrix, count).selectExpr(
        "i", "rank", "j", "value AS corr"
    )
    return matrix.catalogue.label(pairs, i="item_id", j="similar_item_id")


def _ratings_and_users(matrix: RatingMatrix) -> tuple[DataFrame, DataFrame]:
    return matrix.cells().toDF("user_id", "item_id", "rating"), matrix.vectors.select(
        "user_id"
    )
