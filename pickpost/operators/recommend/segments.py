"""User segmentation by k-means clustering of L2-normalized rating vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from pickpost.functions.blocks import to_lists, normalize_rows
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.vectors import ml_vectors
from pickpost.sources.catalogue import require_vectors_fit_in_memory


@dataclass(frozen=True)
class Segments:
    """Clustering result: each user's segment (``members``) and non-zero centroid weights (``centres``)."""

    members: DataFrame
    centres: DataFrame


def taste_segments(
    matrix: RatingMatrix, num_segments: int = 12, seed: int = 1
) -> Segments:
    """Cluster users and compute their squared distance to the segment mean. Ratings must be positive."""
    require_vectors_fit_in_memory(matrix.spark, matrix.width)
    centroids = np.zeros((matrix.width, 1))
    if not matrix.vectors.isEmpty():
        model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(
            ml_vectors(matrix, unit_length=True)
        )
        centroids = np.column_stack(model.clusterCenters())

    # The fitted centroids are one iteration behind the final assignment, so recompute the means.
    totals = matrix.sum_by_item(
        lambda *block: _segment_sums(*block, centroids), 2 * centroids.shape[1]
    )
    sums, sums_of_squares = np.hsplit(totals, 2)
    means = sums / np.maximum(np.rint(sums_of_squares.sum(axis=0)), 1)
    members = matrix.map_users(
        lambda *block: _assign_segments(*block, centroids, means),
        "segment int, distance_sq double",
    )
    weights = matrix.catalogue.table_of(weights=to_lists(means))
    centres = weights.selectExpr(
        "item_id", "posexplode(weights) AS (segment, weight)"
    ).filter("weight != 0")
    return Segments(
        members.drop("entries"), centres.select("segment", "item_id", "weight")
    )


def _squared_distances(
    items: np.ndarray, points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute squared Euclidean distances from unit-length points to each column of ``centroids``."""
    return np.maximum(1 - 2 * points @ centroids[items] + (centroids**2).sum(axis=0), 0)


def _segment_sums(
    items: np.ndarray, ratings: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Sum the points and their squares per segment. Points have unit norm, so the squares add up to a count."""
    points = normalize_rows(ratings)
    membership = np.eye(centroids.shape[1])[
        _squared_distances(items, points, centroids).argmin(axis=1)
    ]
    return np.hstack([points.T @ membership, (points**2).T @ membership])


def _assign_segments(
    items: np.ndarray, ratings: np.ndarray, centroids: np.ndarray, means: np.ndarray
) -> dict:
    points = normalize_rows(ratings)
    segments = _squared_distances(items, points, centroids).argmin(axis=1)
    distance_sq = _squared_distances(items, points, means)[
        np.arange(len(points)), segments
    ]
    return {"segment": segments.astype(np.int32), "distance_sq": distance_sq}
