"""The end-to-end recommender pipeline, and standalone jobs for its stages."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from pickpost.concurrency import alongside
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix, collect_entries
from pickpost.operators.recommend.lists import LIST_LENGTH, recommend
from pickpost.operators.recommend.routes import top_k_items
from pickpost.operators.recommend.similarity import (
    correlation,
    correlation_table,
    model_from_table,
)
from pickpost.operators.recommend.vectors import sparse_vectors
from pickpost.operators.store import gaps
from pickpost.operators.store.scores import score_cells
from pickpost.sources import ratings
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.tables import read_table
from pickpost.storage.files import publish_tables, raise_if_exists
from pickpost.storage.layouts import cell_store, read_cells
from pickpost.storage.quarantine import quarantine
from pickpost.storage.scratch import materialize
from pickpost.storage.table import VersionedTable

log = logging.getLogger(__name__)

CORRELATION = "item_i string, item_j string, corr double"


def run_recommender(
    spark: SparkSession,
    store: str,
    master: str,
    partitions: int | None = None,
    list_length: int = LIST_LENGTH,
    fill_zeros: bool = True,
) -> DataFrame:
    """Score every user in a cell store against the item master, and write their top recommendations.

    Scores use the initial ratings snapshot, so ``fill_zeros`` only affects other readers of the
    store. ``partitions`` sets the partition count for scoring. Each user's score column family is
    fully replaced. Returns the stored score cells. Each step is a single write, so an interrupted
    run leaves the store readable and is safe to retry.
    """
    snapshot = _StoreScan.take(spark, store, Catalogue.read(spark, master))
    cells = snapshot.cells
    catalogue = snapshot.catalogue
    _require_two_users(snapshot.totals.users)
    background_tasks = [
        lambda: quarantine(
            ratings.invalid_cells(cells, catalogue), f"{store}/quarantine/ratings"
        )
    ]
    if fill_zeros:
        background_tasks.append(snapshot.fill)
    with alongside(spark, *background_tasks):
        recommendations = top_k_items(snapshot.matrix(), list_length, partitions)
    return snapshot.table.swap(score_cells(recommendations))


def fill_store(spark: SparkSession, store: str, master: str) -> int:
    """Append a zero cell for every missing user-item pair, and return the number of cells added."""
    return _StoreScan.take(spark, store, Catalogue.read(spark, master)).fill()


def save_model(
    spark: SparkSession,
    cells: str,
    master: str,
    model: str,
    before: datetime | None = None,
    require_two_users: bool = True,
) -> DataFrame:
    """Save the ``items`` and their ``correlation`` matrix to a new folder; return the matrix.

    If ``before`` is set, ratings written at or after it are treated as 0. Having fewer than two users raises
    ``ValueError`` unless ``require_two_users`` is false, in which case each item correlates only with itself.
    """
    raise_if_exists(spark, model)
    ratings_df = ratings.cell_ratings(read_cells(spark, cells))
    catalogue = Catalogue.read(spark, master)
    if before:
        ratings_df = ratings.nullify_ratings_unless(
            ratings_df, ratings.written_before(before)
        )
    matrix = RatingMatrix.of(ratings_df, catalogue).stored()
    if require_two_users:
        _require_two_users(matrix.moments.users)
    correlations = correlation_table(correlation(matrix), catalogue)
    publish_tables(spark, model, correlation=correlations, items=catalogue.listing())
    return read_table(spark, f"{model}/correlation", CORRELATION)


def load_model(
    spark: SparkSession, items: str, matrix: str
) -> tuple[Catalogue, ItemMatrix]:
    """Load a saved item list and correlation matrix, raising an error if they are inconsistent."""
    catalogue = Catalogue.of(read_table(spark, items, "item_id string"))
    return catalogue, model_from_table(
        read_table(spark, matrix, CORRELATION), catalogue
    )


def score_store(
    spark: SparkSession,
    store: str,
    items: str,
    matrix: str,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Apply a saved item list and matrix to a store's current ratings, and write the recommendations.

    Returns the stored score cells.
    """
    catalogue, model = load_model(spark, items, matrix)
    with alongside(spark, model.prepare):
        snapshot = _StoreScan.take(spark, store, catalogue)
    return snapshot.table.swap(
        score_cells(recommend(model, snapshot.matrix(), list_length))
    )


def export_vectors(
    spark: SparkSession, cells: str, master: str, output: str
) -> DataFrame:
    """Write sparse rating ``vectors`` sorted by user ID, along with the ``items`` index table."""
    catalogue = Catalogue.read(spark, master)
    vectors = sparse_vectors(
        RatingMatrix.of(ratings.cell_ratings(read_cells(spark, cells)), catalogue)
    )
    publish_tables(
        spark, output, vectors=vectors.orderBy("user_id"), items=catalogue.listing()
    )
    return read_table(spark, f"{output}/vectors", vectors.schema)


@dataclass(frozen=True)
class _StoreScan:
    """A snapshot of a store's rating cells, with a materialized single-pass aggregation.

    A zero-filled store is almost entirely zeros. To avoid rescanning them, ``ranges`` holds each
    user's non-zero ratings and missing-item ranges.
    """

    table: VersionedTable
    catalogue: Catalogue
    cells: DataFrame
    ranges: DataFrame

    @classmethod
    def take(
        cls, spark: SparkSession, store: str, catalogue: Catalogue
    ) -> "_StoreScan":
        table = cell_store(spark, store)
        if not table.versions():
            raise FileNotFoundError(
                f"{store} holds no cell store; create one with create_store"
            )
        cells = read_cells(spark, store)
        ranges = gaps.cell_ranges(
            ratings.cell_ratings(cells), catalogue, collect_entries("rating")
        )
        return cls(table, catalogue, cells, materialize(ranges))

    @cached_property
    def totals(self) -> Row:
        """Total counts of ``users`` and ``missing`` cells."""
        return self.ranges.selectExpr(
            "count_if(first = 0) AS users", "sum(missing) AS missing"
        ).first()

    def matrix(self) -> RatingMatrix:
        if self.catalogue.bounded:
            return RatingMatrix(
                self.ranges.select("user_id", "entries"), self.catalogue
            )
        cells = self.ranges.selectExpr("user_id", "inline_outer(entries)")
        return RatingMatrix.pack(cells, self.catalogue, "value").stored()

    def fill(self) -> int:
        missing_count = self.totals.missing or 0
        log.info(
            "%d user-item pairs have no cell in %s", missing_count, self.table.path
        )
        if missing_count:
            pairs = gaps.missing_pairs(
                self.ranges.filter("missing > 0"), self.catalogue
            )
            self.table.append(gaps.zero_cells(pairs))
        return missing_count


def _require_two_users(user_count: int) -> None:
    if user_count < 2:
        raise ValueError(
            f"correlation needs at least two users, but the ratings have {user_count}"
        )
