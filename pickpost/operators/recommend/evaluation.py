"""Offline evaluation of recommendations: item coverage, rank changes and holdout metrics."""

from collections.abc import Mapping
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpost.functions.frames import (
    aggregate,
    constant_array,
    union_all,
    with_columns_evaluated_once,
)
from pickpost.operators.matrix.items import Block, ItemMatrix
from pickpost.operators.matrix.moments import Moments
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.lists import (
    LIST_LENGTH,
    DetailColumn,
    explode_list_positions,
    recommend_top_items,
)
from pickpost.operators.recommend.similarity import correlation
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import nullify_ratings_unless, written_before

# Columns from :func:`with_test_cases` to pass through to the recommendation lists.
TEST_CASE_COLUMNS = ("user_id", "targets", "popular")


def compute_coverage(
    model: ItemMatrix, matrix: RatingMatrix, count: int = LIST_LENGTH
) -> DataFrame:
    """Compute each item's mean rank and recommendation counts: total, top 10 and already rated."""

    def is_rated(block: Block, columns: np.ndarray) -> pa.Array:
        return pa.array(np.take_along_axis(block.holds(), columns, axis=1).ravel())

    lists = recommend_top_items(
        model, matrix.vectors, count, detail=DetailColumn("boolean", is_rated)
    )
    recs = explode_list_positions(lists).selectExpr(
        "item", "place + 1 AS rank", "details[place] AS rated"
    )
    coverage = aggregate(
        union_all(recs, matrix.catalogue.items.select("item")),
        ["item"],
        "count(rank) AS lists",
        "count_if(rank <= 10) AS top10_lists",
        "count_if(rated) AS already_rated",
        "avg(rank) AS mean_rank",
    )
    return matrix.catalogue.label(coverage)


def find_rank_changes(
    old: DataFrame, new: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return user-item pairs whose rank differs between two sets of lists. Absent items have a null rank."""
    before = old.selectExpr("user_id", "items AS before")
    after = new.selectExpr("user_id", "items AS after")
    user_items = before.join(after, "user_id", "full").selectExpr(
        "*",
        "explode(array_union(coalesce(before, after), coalesce(after, before))) AS item",
    )
    ranks = user_items.selectExpr(
        "user_id",
        "item",
        "nullif(array_position(before, item), 0) AS old_rank",
        "nullif(array_position(after, item), 0) AS new_rank",
    )
    return catalogue.label(ranks.filter("old_rank IS DISTINCT FROM new_rank"))


def with_test_cases(
    vectors: DataFrame,
    held_out: DataFrame,
    catalogue: Catalogue,
    train_moments: Moments,
    count: int,
) -> DataFrame:
    """Return the vectors of users with held-out ratings, adding the held-out items as ``targets``.

    ``popular`` is the popularity baseline: the most rated items that the user has not rated. For a
    user with n ratings, only the top n + ``count`` items need to be checked.
    """
    matched = catalogue.locate(held_out).filter("item IS NOT NULL")
    targets = aggregate(matched, ["user_id"], "collect_list(item) AS targets")
    popular_items = constant_array(train_moments.by_popularity.tolist(), "int")
    unrated = F.array_except(
        F.slice(popular_items, 1, F.expr(f"size(entries) + {count}")), "entries.item"
    )
    return vectors.join(targets.hint("merge"), "user_id").withColumn(
        "popular", F.slice(unrated, 1, count)
    )


def evaluate_methods(
    test_cases: DataFrame, methods: Mapping[str, str], count: int
) -> DataFrame:
    """Compute hits, precision, recall and MRR at ``count`` against ``targets``, one row per method.

    ``methods`` maps each method name to its recommendation column. Means are over all test cases.
    """
    hit_exprs = {
        f"{column}_hits": f"array_intersect({column}, targets)"
        for column in methods.values()
    }
    metrics = [
        f"""struct(
            '{method}' AS method,
            count(*) AS users,
            coalesce(sum(size({column}_hits)), 0) AS hits,
            avg(size({column}_hits) / {count}) AS mean_precision,
            avg(size({column}_hits) / size(targets)) AS mean_recall,
            avg(coalesce(1 / array_position({column}, get({column}_hits, 0)), 0)) AS mrr)"""
        for method, column in methods.items()
    ]
    summary = with_columns_evaluated_once(test_cases, **hit_exprs).selectExpr(
        f"array({', '.join(metrics)}) AS figures"
    )
    return summary.selectExpr("inline(figures)")


def evaluate_on_holdout(
    ratings: DataFrame,
    catalogue: Catalogue,
    cutoff: datetime,
    min_rating: float = 4,
    count: int = 10,
) -> DataFrame:
    """Train on ratings before ``cutoff`` and evaluate on later ratings of at least ``min_rating``."""
    training = RatingMatrix.of(
        nullify_ratings_unless(ratings, written_before(cutoff)), catalogue
    ).stored()
    held_out = ratings.filter(
        f"NOT {written_before(cutoff)} AND rating >= {min_rating}"
    )
    test_cases = with_test_cases(
        training.vectors, held_out, catalogue, training.moments, count
    )
    lists = recommend_top_items(
        correlation(training),
        test_cases,
        count,
        exclude=Block.holds,
        carry=TEST_CASE_COLUMNS,
    )
    return evaluate_methods(
        lists, {"correlation": "items", "popularity": "popular"}, count
    )
