"""Per-user and per-item profiles of the cell store, and reconciliation against the item master."""

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.matrix.moments import spread_expr, moment_aggregates
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import cell_ratings, rating_family, valid_ratings
from pickpost.sources.status import status_expr


def user_keys(cells: DataFrame) -> DataFrame:
    """Return the distinct IDs of users with a cell in the rating column family, regardless of its value."""
    return rating_family(cells).select("user_id").distinct()


def user_profiles(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Summarize each user's non-zero ratings and count the catalogue items for which they have no cell."""
    nonzero_rating = "if(item IS NOT NULL AND rating != 0, rating, NULL)"
    return aggregate(
        catalogue.locate(cell_ratings(cells)),
        ["user_id"],
        f"count({nonzero_rating}) AS rated",
        f"{catalogue.size} - count(item) AS missing",
        f"avg({nonzero_rating}) AS mean_rating",
        f"min({nonzero_rating}) AS min_rating",
        f"max({nonzero_rating}) AS max_rating",
    )


def item_profiles(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each catalogue item's rater count, rating sums, and mean and standard deviation over all users."""
    nonzero_ratings = valid_ratings(cells, catalogue).filter("rating != 0")
    item_stats = aggregate(
        union_all(nonzero_ratings, catalogue.items),
        ["item_id"],
        *moment_aggregates("rating"),
    )
    return _with_user_count(item_stats, cells).selectExpr(
        "item_id",
        "users",
        "raters",
        "total",
        "total_sq",
        "try_divide(total, users) AS mean",
        f"if(users > 1, sqrt(try_divide({spread_expr('users')}, users - 1)), NULL) AS stddev",
    )


def catalogue_audit(cells: DataFrame, master_lines: DataFrame) -> DataFrame:
    """Classify every item in the item master or the store as unlisted, unrated, constant or ok.

    Correlation is undefined for unrated and constant items.
    """
    master_items = master_lines.filter("line != ''").selectExpr(
        "line AS item_id", "line_id"
    )
    counts = aggregate(
        union_all(cell_ratings(cells), master_items),
        ["item_id"],
        "count(line_id) AS master_lines",
        "count(user_id) AS cells",
        "count(user_id) - count(rating) AS bad_values",
        *moment_aggregates("nullif(rating, 0)"),
    )
    status = status_expr(
        unlisted="master_lines = 0",
        unrated="raters = 0",
        constant="raters = users AND low = high",
    )
    item_stats = _with_user_count(counts, cells)
    return item_stats.selectExpr(
        "item_id", "master_lines", "cells", "bad_values", f"{status} AS status"
    )


def _with_user_count(df: DataFrame, cells: DataFrame) -> DataFrame:
    return df.withColumn("users", user_keys(cells).selectExpr("count(*)").scalar())
