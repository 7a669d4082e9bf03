"""Convert recommendation lists to and from the cell store format."""

from pyspark.sql import DataFrame

from pickpost.sources.catalogue import Catalogue

# Storage format: column family "score" has qualifiers score0, score1, ... with "item:score" values.
SCORE_FAMILY = "score"
SCORE_QUALIFIER = "score"
SCORE_SEPARATOR = ":"


def score_cells(recommendations: DataFrame) -> DataFrame:
    """Encode ``user_id``, ``rank``, ``item_id``, ``score`` rows as cells in the score column family."""
    return recommendations.selectExpr(
        "user_id",
        f"'{SCORE_FAMILY}' AS family",
        f"concat('{SCORE_QUALIFIER}', string(rank - 1)) AS qualifier",
        f"concat(item_id, '{SCORE_SEPARATOR}', string(score)) AS value",
        "current_timestamp() AS written_at",
    )


def parse_score_cells(cells: DataFrame) -> DataFrame:
    """Parse cells encoded by :func:`score_cells`. Item IDs may contain the separator; scores never do."""
    score_expr = f"substring_index(value, '{SCORE_SEPARATOR}', -1)"
    return cells.filter(f"family = '{SCORE_FAMILY}'").selectExpr(
        "user_id",
        "qualifier",
        f"try_cast(substr(qualifier, {len(SCORE_QUALIFIER) + 1}) AS BIGINT) + 1 AS rank",
        f"left(value, length(value) - length({score_expr}) - 1) AS item_id",
        f"try_cast({score_expr} AS DOUBLE) AS score",
    )


def wide_score_rows(
    recommendations: DataFrame, catalogue: Catalogue, list_length: int
) -> DataFrame:
    """Return one wide row per user, with an ``item:score`` column for each of the top ``list_length`` ranks."""
    values_expr = f"zip_with(items, scores, (item, score) -> concat(item, '{SCORE_SEPARATOR}', string(score)))"
    score_columns = [
        f"get(texts, {index}) AS {SCORE_QUALIFIER}{index}"
        for index in range(list_length)
    ]
    labelled_lists = catalogue.label_lists(recommendations, "items", ["user_id"])
    return labelled_lists.selectExpr("user_id", f"{values_expr} AS texts").selectExpr(
        "user_id", *score_columns
    )
