"""Sufficient statistics for the correlation model, updated incrementally by adding or retracting users.

For item indices ``i <= j`` the sums hold the co-rater count (``shared``), the ``dot`` product, and
the cumulative absolute value of all updates to it (``turnover``). They include a constant last item
that every user rates 1, whose products give the item totals and the user count.
"""

import numpy as np
from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.moments import inverse_sqrt
from pickpost.operators.matrix.ratings import CO_RATERS, DOT, RatingMatrix
from pickpost.operators.recommend.similarity import correlation_from_sums
from pickpost.sources.catalogue import Catalogue, require_vectors_fit_in_memory

SCHEMA = "i int, j int, shared double, dot double, turnover double"

# A difference this many times smaller than its operands has lost too much precision to cancellation.
MAX_CANCELLATION = 1e4


def terms(ratings: DataFrame, catalogue: Catalogue, sign: int = 1) -> DataFrame:
    """Compute the partial sums for the users in ``ratings``. A ``sign`` of -1 retracts them."""
    matrix = RatingMatrix.of(ratings, catalogue).with_constant_item()
    return matrix.partial_cross_products(shared=CO_RATERS, dot=DOT).selectExpr(
        "i",
        "j",
        f"{sign} * shared AS shared",
        f"{sign} * dot AS dot",
        "abs(dot) AS turnover",
    )


def merge_partial_sums(*partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums by item pair. Pairs with no co-raters left are dropped, along with their rounding error."""
    sum_exprs = [f"sum({name}) AS {name}" for name in ("shared", "dot", "turnover")]
    return aggregate(union_all(*partial_sums), ["i", "j"], *sum_exprs).where(
        "shared > 0"
    )


class RunningSums:
    """Running sums for a catalogue of ``size`` items, with per-item statistics collected to the driver."""

    def __init__(self, pairs: DataFrame, size: int):
        require_vectors_fit_in_memory(pairs.sparkSession, size)
        self._dots = pairs.where(f"j < {size}").select("i", "j", "dot")
        stats = pairs.where(f"j IN (i, {size})").toArrow().to_pandas()
        diagonal, marginals = (
            stats[stats.j == j].set_index("i").reindex(range(size + 1), fill_value=0)
            for j in (stats.i, size)
        )
        self._users = int(marginals["shared"][size])
        self._raters, self._total = (
            marginals[name].to_numpy()[:size] for name in ("shared", "dot")
        )
        self._total_sq, self._turnover = (
            diagonal[name].to_numpy()[:size] for name in ("dot", "turnover")
        )
        self._spread = self._total_sq - self._total**2 / max(self._users, 1)

    @property
    def is_worn(self) -> bool:
        """Whether retractions have caused catastrophic cancellation, e.g. after correcting an extreme rating."""
        return bool(np.any(self._turnover > MAX_CANCELLATION * self._total_sq))

    @property
    def is_ill_conditioned(self) -> bool:
        """Whether an item rated by every user has a variance too small to compute reliably from the sums."""
        is_near_constant = self._total_sq > MAX_CANCELLATION * self._spread
        return bool(np.any(is_near_constant & (self._raters == self._users)))

    def correlation(self) -> ItemMatrix:
        return correlation_from_sums(
            self._dots, self._total, inverse_sqrt(self._spread), self._users
        )
