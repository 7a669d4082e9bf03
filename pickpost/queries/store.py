"""Queries for reading, auditing, zero-filling and upserting into the rating store."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.operators.store import audits, gaps
from pickpost.plans import loading, recommender
from pickpost.queries.inputs import Inputs
from pickpost.sources.ratings import check_wide_rows, rating_family
from pickpost.sources.tables import WIDE_ROWS_SCHEMA, read_lines, read_table
from pickpost.storage.layouts import cell_store
from pickpost.storage.scratch import scratch_path
from pickpost.storage.table import VERSION


def create_working_store(inputs: Inputs) -> str:
    """Create a writable store from the input cells and return its path, leaving the input unchanged."""
    store_path = scratch_path(inputs.spark, "store")
    loading.create_store(inputs.spark, inputs.cells_path, store_path)
    return store_path


def user_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the recommender's users: all row keys with a cell in the rating column family."""
    return audits.user_keys(Inputs(spark, sf_dir).cells())


def explode_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the wide export into cells, decoded where possible, each with a validation status."""
    wide_df = read_table(
        spark, Inputs(spark, sf_dir).path("rating_rows"), WIDE_ROWS_SCHEMA
    )
    return check_wide_rows(wide_df).select(
        "user_id", "family", "qualifier", "value", "written_at", "status"
    )


def load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each rating cell as a number and return it with its validation status."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "ratings")
    validated_df = loading.load_ratings(
        spark, inputs.cells_path, inputs.master_path, output_path
    )
    return validated_df.select("user_id", "item_id", "rating", "written_at", "status")


def import_wide_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the wide export into the store and return every cell with its source."""
    inputs = Inputs(spark, sf_dir)
    return loading.import_wide_rows(
        spark, inputs.path("rating_rows"), create_working_store(inputs)
    )


def apply_rating_puts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored ratings after applying the write log with last-write-wins semantics."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "ratings")
    return loading.apply_rating_puts(
        spark, inputs.puts_path, inputs.master_path, output_path, inputs.cells_path
    )


def user_rating_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return catalogue coverage and rating statistics for each user."""
    inputs = Inputs(spark, sf_dir)
    return audits.user_profiles(inputs.cells(), inputs.catalogue())


def catalogue_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the item master with the store."""
    inputs = Inputs(spark, sf_dir)
    return audits.catalogue_audit(inputs.cells(), read_lines(spark, inputs.master_path))


def missing_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-item pairs that have no cell in the store."""
    inputs = Inputs(spark, sf_dir)
    catalogue = inputs.catalogue()
    return gaps.missing_pairs(
        gaps.find_gaps(rating_family(inputs.cells()), catalogue), catalogue
    )


def missing_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cells that a zero fill would add, without materialising them."""
    inputs = Inputs(spark, sf_dir)
    return gaps.missing_total(gaps.missing_counts(inputs.cells(), inputs.catalogue()))


def zero_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dense, zero-filled rating matrix the model assumes, without modifying the store."""
    inputs = Inputs(spark, sf_dir)
    return gaps.zero_filled(inputs.cells(), inputs.catalogue())


def zero_fill_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert a zero cell for each missing pair and return the store with the new cells flagged."""
    inputs = Inputs(spark, sf_dir)
    store_path = create_working_store(inputs)
    table = cell_store(spark, store_path)
    added_expr = f"{VERSION} > {table.latest()} AS added"
    recommender.fill_store(spark, store_path, inputs.master_path)
    return table.read_with_versions().selectExpr(*table.keys, "value", added_expr)


def rating_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each user's ratings as a sparse vector indexed by the sorted catalogue."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "vectors")
    return recommender.export_vectors(
        spark, inputs.cells_path, inputs.master_path, output_path
    )
