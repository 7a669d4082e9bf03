"""Ingestion jobs that load raw data into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.concurrency import alongside
from pickpost.operators.joins import make_semi_join_filter
from pickpost.operators.mail.matching import POSTING_VERSION
from pickpost.operators.merges import get_rows_to_upsert
from pickpost.operators.sizing import is_small
from pickpost.operators.store.writes import newer_cells, effective_puts
from pickpost.sources import ratings
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.mail import POSTINGS, RECIPIENTS, SEARCHES, LineFormat
from pickpost.sources.tables import (
    CELLS_SCHEMA,
    PUTS_SCHEMA,
    WIDE_ROWS_SCHEMA,
    read_table,
)
from pickpost.storage import layouts
from pickpost.storage.files import publish_tables
from pickpost.storage.quarantine import quarantine
from pickpost.storage.table import VERSION, VersionedTable


def create_store(spark: SparkSession, cells: str, store: str) -> None:
    """Create a cell store from a Parquet scan of cells. No-op if the store already exists."""
    layouts.cell_store(spark, store).initialize(read_table(spark, cells, CELLS_SCHEMA))


def import_wide_rows(spark: SparkSession, export: str, store: str) -> DataFrame:
    """Decode a wide-row export with binary values and upsert it into a cell store (last write wins).

    Returns the store's cells, with a ``source`` column identifying those written by this import.
    """
    wide_rows = read_table(spark, export, WIDE_ROWS_SCHEMA)
    table = layouts.cell_store(spark, store)
    source_expr = f"if({VERSION} > {table.latest()}, 'import', 'store') AS source"
    with alongside(
        spark,
        lambda: quarantine(
            ratings.undecodable_cells(wide_rows), f"{store}/quarantine/imports"
        ),
    ):
        cells = ratings.decoded_cells(wide_rows)
        table.upsert(newer_cells(_read_matching_rows(table, cells), cells))
    return table.read_with_versions().selectExpr(*table.schema.names, source_expr)


def load_ratings(
    spark: SparkSession, cells: str, master: str, output: str
) -> DataFrame:
    """Split rating cells into typed ``ratings`` and ``quarantine`` tables; return each cell's status."""
    cells_df = layouts.read_cells(spark, cells)
    catalogue = Catalogue.read(spark, master)
    publish_tables(
        spark,
        output,
        ratings=ratings.valid_ratings(cells_df, catalogue),
        quarantine=ratings.invalid_cells(cells_df, catalogue),
    )
    return ratings.check_cells(cells_df, catalogue)


def apply_rating_puts(
    spark: SparkSession,
    puts: str,
    master: str,
    folder: str,
    initial_cells: str | None = None,
) -> DataFrame:
    """Merge a log of rating writes into the rating table in ``folder``, and return the table.

    If the table does not exist, it is initialized from ``initial_cells`` when given, and empty otherwise.
    """
    catalogue = Catalogue.read(spark, master)
    if initial_cells:
        initialize_rating_table(spark, initial_cells, catalogue, folder)
    merge_puts(read_table(spark, puts, PUTS_SCHEMA), catalogue, folder)
    return layouts.rating_table(spark, folder).read().drop("replaced")


def initialize_rating_table(
    spark: SparkSession, cells: str, catalogue: Catalogue, folder: str
) -> None:
    """Create the rating table in ``folder`` from the valid ratings in ``cells``, unless it already exists."""
    initial_ratings = ratings.valid_ratings(layouts.read_cells(spark, cells), catalogue)
    layouts.rating_table(spark, folder).initialize(initial_ratings)


def merge_puts(
    puts: DataFrame, catalogue: Catalogue, folder: str, tag: str | None = None
) -> DataFrame:
    """Quarantine invalid puts, upsert valid ones (last write wins), and return the upserted rows."""
    table = layouts.rating_table(puts.sparkSession, folder)
    invalid_puts = ratings.invalid_puts(puts, catalogue)
    with alongside(
        puts.sparkSession, lambda: quarantine(invalid_puts, f"{folder}/quarantine", tag)
    ):
        return table.upsert(
            effective_puts(
                _read_matching_rows(table, puts), ratings.valid_puts(puts, catalogue)
            ),
            tag,
        )


def load_recipients(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Split a recipient file into typed ``rows`` and ``quarantine`` tables; return each line's status."""
    return _load_lines(spark, RECIPIENTS, lines, output)


def load_saved_searches(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Split a saved-search file into typed ``rows`` and ``quarantine`` tables; return each line's status."""
    return _load_lines(spark, SEARCHES, lines, output)


def merge_postings(spark: SparkSession, delivery: str, folder: str) -> DataFrame:
    """Upsert a batch of postings into the current jobs table in ``folder``, and return the table.

    Only new or superseding rows are written, so late-arriving and duplicate batches are safe.
    """
    lines = POSTINGS.read(spark, delivery)
    table = layouts.job_table(spark, folder)
    with alongside(
        spark, lambda: quarantine(POSTINGS.broken(lines), f"{folder}/quarantine")
    ):
        postings = POSTINGS.valid(lines)
        table.upsert(
            get_rows_to_upsert(
                postings,
                _read_matching_rows(table, postings),
                table.keys,
                POSTING_VERSION,
            )
        )
    return table.read()


def _read_matching_rows(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Read the rows that may share a key with ``incoming``. Large tables are pruned to the matching buckets."""
    existing = table.read()
    return (
        existing
        if is_small(existing)
        else table.read(only=make_semi_join_filter(incoming, table.keys), near=incoming)
    )


def _load_lines(
    spark: SparkSession, line_format: LineFormat, path: str, output: str
) -> DataFrame:
    lines = line_format.read(spark, path)
    publish_tables(
        spark,
        output,
        rows=line_format.valid(lines),
        quarantine=line_format.broken(lines),
    )
    return line_format.check(lines)
