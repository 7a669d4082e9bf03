"""Star rating prediction with probabilistic PCA (Tipping and Bishop, 1999).

The model is fitted by expectation maximisation (EM). In each iteration, tasks infer the factors of
their own users and emit sufficient statistics per item. Unlike in alternating least squares, no task
has to collect all the raters of an item, however popular it is.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from pickpost.functions.blocks import rated_indicator, to_lists
from pickpost.functions.expressions import double
from pickpost.operators.joins import lookup
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import CO_RATERS, RatingMatrix, gram_measure
from pickpost.operators.matrix.solvers import leading_eigenpairs

# Pseudo-counts that shrink item factors, item biases and pair covariances towards the prior.
FACTOR_PRIOR = 8.0
BIAS_PRIOR = 3.0
COVARIANCE_PRIOR = 30.0


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as the global mean, plus item bias, plus the dot product of user and item factors."""

    users: DataFrame
    items: DataFrame
    scale: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, rank: int = 8, num_iterations: int = 4
    ) -> "RatingModel":
        """Fit the model to the observed ratings. Missing ratings are treated as unknown, not 0."""
        params = _initialize_parameters(matrix, rank)
        for _ in range(num_iterations):
            params = _update_parameters(matrix, params)
        users = matrix.map_users(
            lambda *block: {"factors": to_lists(_infer_users(*block, params)[0])},
            "factors array<double>",
        )
        moments = matrix.moments
        bounds = [
            params.mean,
            *moments.low[moments.raters > 0],
            *moments.high[moments.raters > 0],
        ]
        scale = pa.table(
            {"mean": [params.mean], "low": [min(bounds)], "high": [max(bounds)]}
        )
        return cls(
            users.drop("entries"),
            matrix.catalogue.table_of(
                bias=params.bias, factors=to_lists(params.factors)
            ),
            matrix.spark.createDataFrame(scale),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column clipped to the training range. Unknown users and items contribute 0."""
        mean, low, high = map(double, self._scale)
        joined = lookup(
            pairs, self.users.withColumnRenamed("factors", "taste"), ["user_id"], "left"
        )
        joined = lookup(joined, self.items, ["item_id"], "left")
        dot_expr = "aggregate(zip_with(taste, factors, (a, b) -> a * b), 0D, (total, term) -> total + term)"
        prediction_expr = f"{mean} + coalesce(bias, 0) + coalesce({dot_expr}, 0)"
        return joined.selectExpr(
            *pairs.columns,
            f"greatest(least({prediction_expr}, {high}), {low}) AS prediction",
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the RMSE of the predictions and of a baseline that always predicts the global mean."""
        return predictions.selectExpr(
            "count(*) AS ratings",
            "sqrt(avg(pow(rating - prediction, 2))) AS rmse",
            f"sqrt(avg(pow(rating - {double(self._scale.mean)}, 2))) AS baseline_rmse",
        )

    @cached_property
    def _scale(self) -> Row:
        return self.scale.select("mean", "low", "high").first()


class _Parameters(NamedTuple):
    mean: float
    noise: float
    bias: np.ndarray
    factors: np.ndarray


def _initialize_parameters(matrix: RatingMatrix, rank: int) -> _Parameters:
    """Initialize biases from damped item means, and factors from the co-rater covariance's top eigenvectors."""
    moments = matrix.moments
    num_ratings = max(1, moments.raters.sum())
    mean = moments.total.sum() / num_ratings
    noise_variance = max(moments.total_sq.sum() / num_ratings - mean**2, 1e-9) / 2
    bias = (moments.total - moments.raters * mean) / (moments.raters + BIAS_PRIOR)

    residuals = gram_measure(
        lambda items, ratings: (ratings - mean - bias[items]) * rated_indicator(ratings)
    )
    pairs = matrix.cross_products(shared=CO_RATERS, dot=residuals).filter("i != j")
    shrunk_cov = pairs.selectExpr(
        "i", "j", f"dot / (shared + {COVARIANCE_PRIOR}) AS value"
    )
    eigvals, eigvecs = leading_eigenpairs(
        ItemMatrix.symmetric(shrunk_cov, matrix.width), rank, tolerance=1e-6
    )
    return _Parameters(
        mean, noise_variance, bias, eigvecs * np.sqrt(np.maximum(eigvals, 0))
    )


def _update_parameters(matrix: RatingMatrix, params: _Parameters) -> _Parameters:
    """Run one EM iteration: regress each item's ratings on its raters' inferred factors."""
    rater_counts = matrix.moments.raters
    rank = params.factors.shape[1]
    num_coeffs = rank + 1
    sums = matrix.sum_by_item(
        lambda *block: _normal_equations(*block, params), num_coeffs * (num_coeffs + 1)
    )
    prior_weights = np.array([FACTOR_PRIOR] * rank + [BIAS_PRIOR])
    prior_mean = np.append(
        rater_counts @ params.factors / max(1, rater_counts.sum()), 0.0
    )
    lhs = sums[:, :-num_coeffs].reshape(-1, num_coeffs, num_coeffs) + np.diag(
        prior_weights
    )
    coeffs = np.linalg.solve(
        lhs, (sums[:, -num_coeffs:] + prior_weights * prior_mean)[:, :, None]
    )[:, :, 0]
    return params._replace(factors=coeffs[:, :rank], bias=coeffs[:, rank])


def _infer_users(
    items: np.ndarray, ratings: np.ndarray, params: _Parameters
) -> tuple[np.ndarray, ...]:
    """Compute the posterior mean and covariance of each user's factors, given item factors and biases."""
    loadings = params.factors[items]
    is_rated = rated_indicator(ratings)
    rank = loadings.shape[1]
    outer_products = (loadings[:, :, None] * loadings[:, None, :]).reshape(
        len(items), rank * rank
    )
    precision = (is_rated @ outer_products).reshape(
        len(ratings), rank, rank
    ) / params.noise + np.eye(rank)
    covariance = np.linalg.inv(precision)
    projected_residuals = (
        ((ratings - params.mean - params.bias[items]) * is_rated)
        @ loadings
        / params.noise
    )
    return np.einsum("uij,uj->ui", covariance, projected_residuals), covariance


def _normal_equations(
    items: np.ndarray, ratings: np.ndarray, params: _Parameters
) -> np.ndarray:
    """Compute one block's contribution to both sides of each item's normal equations."""
    user_factors, covariance = _infer_users(items, ratings, params)
    design_matrix = np.column_stack([user_factors, np.ones(len(user_factors))])
    is_rated = rated_indicator(ratings)
    second_moments = design_matrix[:, :, None] * design_matrix[:, None, :]
    second_moments[:, :-1, :-1] += covariance
    lhs = is_rated.T @ second_moments.reshape(len(design_matrix), -1)
    return np.hstack([lhs, ((ratings - params.mean) * is_rated).T @ design_matrix])
