"""Incrementally update a correlation model from the write log.

The model is stored as running sums over users. An update subtracts the previous contributions of
users whose ratings changed and adds their new ones; other users are not reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession

from pickpost.operators.joins import make_semi_join_filter
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend import running_sums
from pickpost.operators.recommend.running_sums import RunningSums
from pickpost.operators.recommend.similarity import correlation, correlation_table
from pickpost.operators.store.writes import clear_timestamp_if_null
from pickpost.plans.loading import merge_puts
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import cell_ratings
from pickpost.sources.tables import PUTS_SCHEMA, read_table
from pickpost.storage import files, layouts


def start_model(spark: SparkSession, cells: str, master: str, folder: str) -> None:
    """Initialize the state of an incremental model, skipping steps completed by a previous run."""
    if files.exists(spark, f"{folder}/catalogue"):
        catalogue = _load_catalogue(spark, folder)
    else:
        catalogue = Catalogue.read(spark, master)
        files.publish_tables(spark, f"{folder}/catalogue", items=catalogue.listing())
    table = layouts.rating_table(spark, folder)
    table.initialize(
        clear_timestamp_if_null(cell_ratings(layouts.read_cells(spark, cells)))
    )
    if not _latest_sums_version(spark, folder):
        _save_sums(folder, table.latest(), running_sums.terms(table.read(), catalogue))


def refresh_model(spark: SparkSession, puts: str, folder: str) -> DataFrame:
    """Apply a write log to a saved model, and return its correlation matrix.

    The sums are saved under the rating table version they reflect. If a run fails between writing
    the ratings and the sums, the next run detects the stale sums and updates them. A full
    recomputation is needed only when the sums have lost too much numerical precision.
    """
    sums_version = _latest_sums_version(spark, folder)
    if not sums_version:
        raise FileNotFoundError(f"{folder} holds no model; create one with start_model")
    catalogue = _load_catalogue(spark, folder)
    table = layouts.rating_table(spark, folder)
    merge_puts(read_table(spark, puts, PUTS_SCHEMA), catalogue, folder)

    pair_sums = _load_sums(spark, folder, sums_version)
    changes = table.written_after(sums_version)
    if not changes.isEmpty():
        changed_users_filter = make_semi_join_filter(changes, ["user_id"])
        old, new = (
            table.read(version, only=changed_users_filter, near=changes)
            for version in (sums_version, None)
        )
        deltas = running_sums.terms(old, catalogue, sign=-1), running_sums.terms(
            new, catalogue
        )
        pair_sums = _save_sums(folder, table.latest(), pair_sums, *deltas)
    sums = RunningSums(pair_sums, catalogue.size)
    if sums.is_worn:
        table.compact()
        pair_sums = _save_sums(
            folder, table.latest(), running_sums.terms(table.read(), catalogue)
        )
        sums = RunningSums(pair_sums, catalogue.size)
    if sums.is_ill_conditioned:
        return correlation_table(
            correlation(RatingMatrix.of(table.read(), catalogue).stored()), catalogue
        )
    return correlation_table(sums.correlation(), catalogue)


def _load_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    return Catalogue.of(
        read_table(spark, f"{folder}/catalogue/items", "item_id string")
    )


def _latest_sums_version(spark: SparkSession, folder: str) -> int:
    names = files.list_names(spark, f"{folder}/sums")
    return max((int(name) for name in names if name.isdigit()), default=0)


def _load_sums(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return read_table(spark, f"{folder}/sums/{version}/pairs", running_sums.SCHEMA)


def _save_sums(folder: str, version: int, *partial_sums: DataFrame) -> DataFrame:
    spark = partial_sums[0].sparkSession
    files.publish_tables(
        spark,
        f"{folder}/sums/{version}",
        pairs=running_sums.merge_partial_sums(*partial_sums),
    )
    return _load_sums(spark, folder, version)
