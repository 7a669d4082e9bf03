"""The baseline predictor: global mean plus user bias plus item bias."""

import numpy as np
from pyspark.sql import DataFrame

from pickpost.concurrency import alongside
from pickpost.functions.blocks import rated_indicator
from pickpost.functions.expressions import double
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix, gram_measure
from pickpost.operators.matrix.solvers import conjugate_gradient


def fit_rating_baselines(matrix: RatingMatrix, penalty: float = 5.0) -> DataFrame:
    """Fit user and item baselines (global mean plus ridge-regression bias) on a matrix of positive ratings.

    The optimal user biases have a closed form given the item biases. Substituting it leaves a
    linear system over the items alone, so the exact solution takes a fixed number of passes over
    the ratings, whereas alternating updates would take dozens.
    """
    rater_counts = matrix.moments.raters
    global_mean = matrix.moments.total.sum() / max(1, rater_counts.sum())

    def compute_user_biases(
        items: np.ndarray, ratings: np.ndarray, item_biases: np.ndarray
    ) -> np.ndarray:
        is_rated = rated_indicator(ratings)
        residual_sums = ratings.sum(axis=1) - is_rated @ (
            global_mean + item_biases[items]
        )
        return residual_sums / (is_rated.sum(axis=1) + penalty)

    def normalize_by_user(items: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        is_rated = rated_indicator(ratings)
        return is_rated / np.sqrt(is_rated.sum(axis=1, keepdims=True) + penalty)

    def sum_item_residuals(items: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        predicted = global_mean + compute_user_biases(
            items, ratings, np.zeros(len(rater_counts))
        )
        return (ratings.sum(axis=0) - predicted @ rated_indicator(ratings))[:, None]

    coupling = ItemMatrix.symmetric(
        matrix.cross_products(value=gram_measure(normalize_by_user)), len(rater_counts)
    )
    with alongside(matrix.spark, coupling.prepare):
        rhs = matrix.sum_by_item(sum_item_residuals, 1)[:, 0]
    diagonal = rater_counts + penalty
    biases = conjugate_gradient(
        lambda vector: diagonal * vector - coupling.times(vector[:, None])[:, 0],
        rhs,
        diagonal,
    )

    users = matrix.map_users(
        lambda *block: {"bias": compute_user_biases(*block, biases)}, "bias double"
    )
    items = matrix.catalogue.table_of(ratings=rater_counts, bias=biases).filter(
        "ratings > 0"
    )
    baseline_expr = f"{double(global_mean)} + bias AS baseline"
    return users.selectExpr(
        "'user' AS kind",
        "user_id AS entity_id",
        "bigint(size(entries)) AS ratings",
        baseline_expr,
    ).union(items.selectExpr("'item'", "item_id", "ratings", baseline_expr))
