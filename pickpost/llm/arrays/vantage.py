"""Vantage-point trees (Yianilos, 1993) for nearest-neighbor search by cosine similarity.

Euclidean distance between unit vectors is a metric that ranks neighbors the same way as cosine
similarity. The tree is stored implicitly as a row ordering: each node's range holds its vantage
point, then the half of the remaining rows inside its radius, then the half outside.
"""

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from pickpost.llm.arrays.ragged import Ragged

LEAF_ROWS = 128

# Vector elements per scoring batch. Bounds memory, since every row in a leaf may tie for every query.
PAIR_CELLS = 1 << 20

# Upper bound on the floating-point error in a computed distance.
DISTANCE_TOLERANCE = 1e-6


class Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Points":
        """Build points, scaling each vector by a power of two to keep squares in range without changing cosines."""
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        return cls(ids, vectors, norms, vectors / norms[:, None])


def build_tree(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and the radius at each vantage point's position."""
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_ROWS:
            descendants = order[low + 1 : high]
            middle = _midpoint(low, high)
            distances = _cosine_to_euclidean(
                unit_vectors[descendants] @ unit_vectors[order[low]]
            )
            inner, outer = np.split(
                np.argsort(distances, kind="stable"), [middle - low - 1]
            )
            radii[low] = (distances[inner[-1]] + distances[outer[0]]) / 2
            # Put the farthest row first in each half, since extreme points make the best vantage points.
            descendants[:] = descendants[np.concatenate([inner[::-1], outer[::-1]])]
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


def find_leaves_within_radius(
    tree: np.ndarray,
    radii: np.ndarray,
    unit_vectors: np.ndarray,
    search_radii: np.ndarray,
) -> Ragged:
    """Return the start offsets of the leaves within each vector's search radius. Radius 0 yields one leaf."""
    leaves = {}
    stack = [(0, len(radii), np.arange(len(unit_vectors), dtype=np.int32))]
    while stack:
        low, high, points = stack.pop()
        if high - low <= LEAF_ROWS:
            leaves[low] = points
        elif len(points):
            margins = (
                _cosine_to_euclidean(unit_vectors[points] @ tree[low]) - radii[low]
            )
            middle = _midpoint(low, high)
            inner = points[margins <= search_radii[points]]
            outer = points[-margins < search_radii[points]]
            stack += [(low + 1, middle, inner), (middle, high, outer)]
    in_range = np.zeros((len(unit_vectors), len(leaves)), bool)
    for column, points in enumerate(leaves.values()):
        in_range[points, column] = True
    leaf_offsets = np.broadcast_to(np.fromiter(leaves, np.int32), in_range.shape)
    return Ragged.of_lengths(leaf_offsets[in_range], in_range.sum(axis=1))


class TreeSearch:
    """Batched k-nearest-neighbor search over a single tree.

    ``ids`` and ``scores`` hold each query's current top matches; a score of ``-inf`` marks an empty slot.
    Rows that score below a query's minimum score may be pruned.
    """

    def __init__(
        self,
        rows: Points,
        radii: np.ndarray,
        queries: Points,
        count: int,
        min_scores: ArrayLike = -np.inf,
    ):
        self._rows = rows
        self._radii = radii
        self._queries = queries
        self._floors = np.broadcast_to(min_scores, len(queries.ids))
        self._home = np.full(len(queries.ids), -1)
        self.ids = np.zeros((len(queries.ids), count), np.int64)
        self.scores = np.full(self.ids.shape, -np.inf)
        self.compared = 0

    def run(self, pruning_factor: float) -> None:
        """Search each query's own leaf for an initial bound, then every branch the bound cannot prune."""
        all_queries = np.arange(len(self.ids))
        self._visit(0, len(self._radii), all_queries, None)
        self._visit(0, len(self._radii), all_queries, pruning_factor)

    def _visit(
        self, low: int, high: int, queries: np.ndarray, pruning_factor: float | None
    ) -> None:
        if not len(queries):
            return
        if high - low <= LEAF_ROWS:
            self._offer(low, high, queries[self._home[queries] != low])
            if pruning_factor is None:
                self._home[queries] = low
            return
        margins = (
            _cosine_to_euclidean(self._queries.units[queries] @ self._rows.units[low])
            - self._radii[low]
        )
        middle = _midpoint(low, high)
        if pruning_factor is None:
            self._visit(low + 1, middle, queries[margins <= 0], None)
            self._visit(middle, high, queries[margins > 0], None)
            return
        self._offer(low, low + 1, queries)
        # By the triangle inequality, no row in a branch is closer than the branch's boundary.
        for start, end, lower_bound in (
            (low + 1, middle, margins),
            (middle, high, -margins),
        ):
            in_range = pruning_factor * (
                lower_bound - DISTANCE_TOLERANCE
            ) <= _cosine_to_euclidean(self._to_beat(queries))
            self._visit(start, end, queries[in_range], pruning_factor)

    def _to_beat(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[queries, -1], self._floors[queries])

    def _cosines(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        dot_products = (self._queries.vectors[queries] * self._rows.vectors[rows]).sum(
            axis=1
        )
        return dot_products / (self._queries.norms[queries] * self._rows.norms[rows])

    def _offer(self, low: int, high: int, queries: np.ndarray) -> None:
        """Update the top matches: prefilter by matrix product, then rescore pairwise so identical rows tie."""
        approx_scores = self._queries.units[queries] @ self._rows.units[low:high].T
        self.compared += approx_scores.size
        query_indices, rows = np.nonzero(
            approx_scores >= self._to_beat(queries)[:, None] - DISTANCE_TOLERANCE
        )
        query_indices = queries[query_indices]
        rows = rows + low
        pairs = np.stack([query_indices, rows])
        num_batches = len(rows) * self._rows.units.shape[1] // PAIR_CELLS + 1
        cosines = np.concatenate(
            [
                self._cosines(*batch)
                for batch in np.array_split(pairs, num_batches, axis=1)
            ]
        )

        updated_queries = np.unique(query_indices)
        count = self.ids.shape[1]
        candidate_queries = np.concatenate(
            [updated_queries.repeat(count), query_indices]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), self._rows.ids[rows]])
        scores = np.concatenate([self.scores[updated_queries].ravel(), cosines])
        order = np.lexsort((ids, -scores, candidate_queries))
        top_k = order[
            np.searchsorted(candidate_queries[order], updated_queries)[:, None]
            + np.arange(count)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
