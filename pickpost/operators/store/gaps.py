"""Find and zero-fill user-item pairs that have no cell in the store."""

from pyspark.sql import DataFrame

from pickpost import limits
from pickpost.functions.frames import aggregate
from pickpost.operators.sizing import repartition_for_fanout
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import (
    RATING_FAMILY,
    cell_ratings,
    rating_family,
    valid_ratings,
)
from pickpost.storage.scratch import materialize

# Sentinel cell value for an unrated item.
UNRATED = "0"


def missing_counts(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count each user's ``missing`` cells: the catalogue items for which they have no rating cell."""
    indexed_cells = catalogue.locate(rating_family(cells))
    return aggregate(
        indexed_cells, ["user_id"], f"{catalogue.size} - count(item) AS missing"
    )


def missing_total(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`missing_counts` into a single row with total ``users`` and ``missing`` cells."""
    return counts.selectExpr(
        "count(*) AS users", "coalesce(sum(missing), 0) AS missing"
    )


def cell_ranges(cells: DataFrame, catalogue: Catalogue, *agg_exprs: str) -> DataFrame:
    """Summarize each user's item coverage from ``user_id``, ``item_id`` cells, with optional extra aggregates.

    Each row covers one user and the item indices from ``first`` to ``last``. ``missing`` counts the absent
    items; if there are any, ``filled`` lists those present. A catalogue within the size limit is a single range.
    """
    range_size = limits.CATALOGUE_ITEMS.of(cells.sparkSession)
    binned_cells = catalogue.locate(cells).selectExpr(
        "*", f"coalesce(item - item % {range_size}, 0) AS first"
    )
    ranges = aggregate(
        binned_cells, ["user_id", "first"], "collect_list(item) AS held", *agg_exprs
    )
    if catalogue.size > range_size:
        ranges = materialize(ranges)
        starts = f"explode(sequence(0, {catalogue.size - 1}, {range_size})) AS first"
        all_ranges = ranges.select("user_id").distinct().selectExpr("user_id", starts)
        ranges = all_ranges.join(ranges, ["user_id", "first"], "left")
    return ranges.selectExpr(
        "* EXCEPT (held)",
        f"least(first + {range_size}, {catalogue.size}) - 1 AS last",
        "last + 1L - first - coalesce(array_size(held), 0) AS missing",
        "if(missing > 0, coalesce(held, array()), NULL) AS filled",
    )


def find_gaps(pairs: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the :func:`cell_ranges` rows with at least one missing item."""
    return cell_ranges(pairs, catalogue).filter("missing > 0")


def missing_pairs(gaps: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Explode the ranges from :func:`find_gaps` into one row per missing user-item pair.

    The complement is computed per row, which avoids building or shuffling a user-item cross join.
    """
    item_expr = "explode(array_except(sequence(first, last), filled)) AS item"
    return catalogue.label(
        repartition_for_fanout(gaps, "user_id", growth=catalogue.size).selectExpr(
            "user_id", item_expr
        )
    )


def zero_cells(pairs: DataFrame) -> DataFrame:
    """Build cells that mark the pairs as unrated. They have no timestamp, so any real write supersedes them."""
    return pairs.selectExpr(
        "user_id",
        f"'{RATING_FAMILY}' AS family",
        "item_id AS qualifier",
        f"'{UNRATED}' AS value",
    )


def zero_filled(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return a ``rating`` for every user-item pair, defaulting to 0 where the store has none."""
    rated_pairs = cell_ratings(cells).selectExpr(
        "user_id", "if(rating IS NULL, NULL, item_id) AS item_id"
    )
    zero_ratings = missing_pairs(
        find_gaps(rated_pairs, catalogue), catalogue
    ).selectExpr("*", "0D AS rating")
    return zero_ratings.unionByName(valid_ratings(cells, catalogue).drop("written_at"))
