"""Per-item statistics over all users, computed from the non-zero ratings alone.

An item's *spread* is its sum of squared deviations from the mean, treating missing ratings as 0,
and its *scale* is the inverse square root of the spread. Both are exactly 0 for a constant item,
which is detected by comparing its min and max rather than by using a tolerance.
"""

from dataclasses import dataclass

import numpy as np


def moment_aggregates(rating: str) -> list[str]:
    """Return SQL aggregates over an item's non-zero ratings; ``scatter`` is centered on their own mean."""
    return [
        f"count({rating}) AS raters",
        f"coalesce(sum({rating}), 0) AS total",
        f"coalesce(sum({rating} * {rating}), 0) AS total_sq",
        f"if(min({rating}) < max({rating}), var_pop({rating}) * count({rating}), 0) AS scatter",
        f"coalesce(min({rating}), 0) AS low",
        f"coalesce(max({rating}), 0) AS high",
    ]


def spread_expr(num_users: int | str) -> str:
    """Return a SQL expression for the spread, using the columns from :func:`moment_aggregates`."""
    return f"if(raters > 0, scatter + total * total / raters * ({num_users} - raters) / greatest({num_users}, 1), 0)"


def inverse_sqrt(spreads: np.ndarray) -> np.ndarray:
    """Return the inverse square root of each spread, or 0 where the spread is not positive."""
    return 1 / np.sqrt(np.where(spreads > 0, spreads, np.inf))


@dataclass(frozen=True)
class Moments:
    """The columns from :func:`moment_aggregates` as arrays indexed by item."""

    users: int
    raters: np.ndarray
    total: np.ndarray
    total_sq: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        unrated_fraction = (self.users - self.raters) / max(self.users, 1)
        return inverse_sqrt(
            self.scatter + self.total**2 / np.maximum(self.raters, 1) * unrated_fraction
        )

    @property
    def common_offset(self) -> np.ndarray:
        """The value closest to 0 in each item's rating range. Subtracting it avoids precision loss in sums."""
        return np.clip(0, self.low, self.high)

    @property
    def by_popularity(self) -> np.ndarray:
        """Item indices sorted by descending rater count, with ties broken by ID."""
        return np.argsort(-self.raters, kind="stable")
