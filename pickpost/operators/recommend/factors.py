"""Low-rank models: principal components of the correlation model, and latent factors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pickpost.functions.blocks import pack, rated_indicator, to_lists
from pickpost.functions.expressions import SCORE_DECIMALS, score_key
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix, gram_measure
from pickpost.operators.matrix.solvers import leading_eigenpairs
from pickpost.operators.recommend.lists import recommend_top_items
from pickpost.sources.catalogue import Catalogue

NUM_LATENT_FACTORS = 12


def principal_components(
    model: ItemMatrix, catalogue: Catalogue, count: int = 5
) -> DataFrame:
    """Return the largest eigenvalues of a symmetric model, with every item's ``loading`` per component."""
    values, vectors = leading_eigenpairs(model, count)
    components = pack(
        np.ones(vectors.shape, bool),
        eigenvalue=np.tile(values, (len(vectors), 1)),
        loading=vectors,
    )
    cells = catalogue.table_of(axes=components).selectExpr(
        "item_id", "posexplode(axes) AS (place, axis)"
    )
    return cells.selectExpr("place + 1 AS component", "item_id", "axis.*")


@dataclass(frozen=True)
class TasteModel:
    """Latent user and item ``factors`` whose dot product scores how likely a user is to rate an item.

    ``users`` also holds each user's training ``entries``.
    """

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, matrix: RatingMatrix, rank: int = NUM_LATENT_FACTORS) -> "TasteModel":
        """Fit a truncated SVD of the degree-normalized binary interaction matrix.

        Entries are divided by the square roots of the user and item rating counts. Otherwise
        crawlers and very popular items would dominate the factors.
        """
        item_norms = np.sqrt(np.maximum(matrix.moments.raters, 1))

        def normalize(items: np.ndarray, ratings: np.ndarray) -> np.ndarray:
            is_rated = rated_indicator(ratings)
            return (
                is_rated
                / item_norms[items]
                / np.sqrt(np.maximum(is_rated.sum(axis=1, keepdims=True), 1))
            )

        gram_matrix = ItemMatrix.symmetric(
            matrix.cross_products(value=gram_measure(normalize)), len(item_norms)
        )
        _, basis = leading_eigenpairs(gram_matrix, rank, tolerance=1e-6)
        users = matrix.map_users(
            lambda items, ratings: {
                "factors": to_lists(
                    rated_indicator(ratings) / item_norms[items] @ basis[items]
                )
            },
            "factors array<double>",
        )
        return cls(
            users,
            matrix.catalogue.table_of(factors=to_lists(basis * item_norms[:, None])),
        )

    def item_matrix(
        self, catalogue: Catalogue, rank: int = NUM_LATENT_FACTORS
    ) -> ItemMatrix:
        cells = catalogue.locate(self.items, name="i").selectExpr(
            "i", "posexplode(factors) AS (j, value)"
        )
        return ItemMatrix(cells, catalogue.size, rank)


def recommend_unseen_items(
    item_factors: ItemMatrix,
    users: DataFrame,
    count: int,
    carry: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Recommend the top items for users of a :class:`TasteModel`, excluding their training items.

    Scores are rounded to the precision used for ranking, so they are non-increasing within a list.
    """
    entries_expr = "transform(factors, (value, j) -> struct(j, value)) AS entries"
    vectors = users.selectExpr(*carry, "entries AS seen", entries_expr)
    lists = recommend_top_items(
        item_factors,
        vectors,
        count,
        exclude=lambda block: block.holds("seen"),
        carry=carry,
    )
    rounded_scores = f"transform(scores, score -> {score_key('score')} / 1e{SCORE_DECIMALS} + 0D) AS scores"
    return lists.selectExpr(*carry, "items", rounded_scores)
