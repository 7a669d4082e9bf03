"""Last-write-wins conflict resolution between stored cells or ratings and incoming writes."""

from pyspark.sql import DataFrame

from pickpost.functions.frames import union_all
from pickpost.operators.merges import get_latest_rows, get_rows_to_upsert

CELL_KEY = ("user_id", "family", "qualifier")
RATING_KEY = ("user_id", "item_id")

# Last write wins. Ties are broken by the highest put_id, with a null put_id ranking lowest.
RATING_VERSION = ("written_at", "put_id")

_RATING_COLUMNS = (*RATING_KEY, *RATING_VERSION, "rating")


def newer_cells(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming cells that are new or supersede an existing cell.

    Last write wins. Ties are resolved in favour of the existing cell, then the greatest value.
    """
    return get_rows_to_upsert(incoming, existing, CELL_KEY, ["written_at"]).drop(
        "stored"
    )


def effective_puts(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the valid puts to upsert into a rating table, with the previous rating in ``replaced``."""
    upserts = get_rows_to_upsert(
        puts.select(*_RATING_COLUMNS), existing, RATING_KEY, RATING_VERSION
    )
    return upserts.selectExpr(*_RATING_COLUMNS, "stored.rating AS replaced")


def clear_timestamp_if_null(ratings: DataFrame) -> DataFrame:
    """Clear ``written_at`` on null ratings, so the user is retained but any put supersedes the row."""
    return ratings.selectExpr(
        *RATING_KEY, "rating", "if(rating IS NULL, NULL, written_at) AS written_at"
    )


def with_puts(ratings: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the cell ratings with the valid puts applied, keeping the latest row per user and item."""
    writes = union_all(clear_timestamp_if_null(ratings), puts.select(*_RATING_COLUMNS))
    return get_latest_rows(writes, RATING_KEY, RATING_VERSION)
