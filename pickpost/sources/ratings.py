"""Parse and validate ratings from wide-column store text cells, the write log and binary exports."""

from datetime import datetime

from pyspark.sql import DataFrame

from pickpost.functions.expressions import timestamp
from pickpost.functions.frames import with_columns_evaluated_once
from pickpost.functions.text import decode_utf8, to_number
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.status import accepted_rows, status_expr, rejected_rows

# The column family of the store that holds ratings.
RATING_FAMILY = "evaluation"


def rating_family(cells: DataFrame) -> DataFrame:
    """Filter cells to the rating column family and rename the qualifier to ``item_id``."""
    rating_cells = cells.filter(f"family = '{RATING_FAMILY}'")
    return rating_cells.selectExpr(
        "user_id", "qualifier AS item_id", "value", "written_at"
    )


def cell_ratings(cells: DataFrame) -> DataFrame:
    """Return the rating cells with a parsed ``rating``, which is null for non-numeric values."""
    return with_columns_evaluated_once(rating_family(cells), rating=to_number("value"))


def nullify_ratings_unless(ratings: DataFrame, condition: str) -> DataFrame:
    """Set ratings that fail ``condition`` to null, keeping the rows so their users are still counted."""
    return ratings.selectExpr(
        "* EXCEPT (rating)", f"if({condition}, rating, NULL) AS rating"
    )


def written_before(cutoff: datetime) -> str:
    return f"written_at < {timestamp(cutoff)}"


def check_cells(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the rating cells with a validation status: unknown_item, bad_value or ok."""
    return _with_status(cell_ratings(cells), catalogue)


def valid_ratings(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the cells with a numeric rating for an item in the catalogue."""
    return accepted_rows(
        check_cells(cells, catalogue), "user_id", "item_id", "rating", "written_at"
    )


def invalid_cells(cells: DataFrame, catalogue: Catalogue) -> DataFrame:
    return rejected_rows(
        check_cells(cells, catalogue), "user_id", "item_id", "value", "written_at"
    )


def check_puts(puts: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add a parsed ``rating`` and a validation status to write log records. Supports streaming input."""
    parsed = with_columns_evaluated_once(puts, rating=to_number("value"))
    return _with_status(
        parsed, catalogue, no_user="user_id IS NULL", no_time="written_at IS NULL"
    )


def valid_puts(puts: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the valid writes without deduplicating redelivered records."""
    validated = check_puts(puts, catalogue)
    return accepted_rows(
        validated, "put_id", "user_id", "item_id", "rating", "written_at", "arrived_at"
    )


def invalid_puts(puts: DataFrame, catalogue: Catalogue) -> DataFrame:
    return rejected_rows(check_puts(puts, catalogue), *puts.columns)


def check_wide_rows(wide_rows: DataFrame) -> DataFrame:
    """Explode a wide export into one decoded row per cell, with a status: null_field, bad_utf8 or ok.

    The raw bytes are kept in ``row_key``, ``raw_qualifier`` and ``raw_value`` for the quarantine table.
    """
    cells = wide_rows.selectExpr(
        "row_key", "inline(cells) AS (family, raw_qualifier, raw_value, written_at)"
    )
    decoded = with_columns_evaluated_once(
        cells,
        user_id=decode_utf8("row_key"),
        qualifier=decode_utf8("raw_qualifier"),
        value=decode_utf8("raw_value"),
    )
    status = status_expr(
        null_field=_any_null(*cells.columns),
        bad_utf8=_any_null("user_id", "qualifier", "value"),
    )
    return decoded.selectExpr("*", f"{status} AS status")


def decoded_cells(wide_rows: DataFrame) -> DataFrame:
    """Return the successfully decoded cells of a wide export in the cell store schema."""
    return accepted_rows(
        check_wide_rows(wide_rows),
        "user_id",
        "family",
        "qualifier",
        "value",
        "written_at",
    )


def undecodable_cells(wide_rows: DataFrame) -> DataFrame:
    validated = check_wide_rows(wide_rows)
    return rejected_rows(
        validated, "row_key", "family", "raw_qualifier", "raw_value", "written_at"
    )


def _any_null(*columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def _with_status(parsed: DataFrame, catalogue: Catalogue, **faults: str) -> DataFrame:
    status = status_expr(
        **faults, unknown_item="item IS NULL", bad_value="rating IS NULL"
    )
    return catalogue.locate(parsed).selectExpr("* EXCEPT (item)", f"{status} AS status")
