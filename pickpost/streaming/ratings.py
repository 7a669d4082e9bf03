"""Incremental updates to ratings, item totals and recommendation lists from the write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pickpost.concurrency import alongside
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import make_semi_join_filter
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.lists import LIST_LENGTH, recommend
from pickpost.plans.loading import merge_puts, initialize_rating_table
from pickpost.plans.recommender import load_model
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import valid_puts
from pickpost.sources.tables import PUTS_SCHEMA
from pickpost.storage import layouts
from pickpost.storage.table import VersionedTable
from pickpost.streaming.runner import Pace, for_each_batch


def follow_ratings(
    spark: SparkSession, puts: str, master: str, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert the write log into the rating table in ``folder`` with last-write-wins semantics."""
    catalogue = Catalogue.read(spark, master)

    def upsert_ratings(batch_df: DataFrame, tag: str) -> None:
        merge_puts(batch_df, catalogue, folder, tag)

    return for_each_batch(
        pace.follow(spark, puts, PUTS_SCHEMA), folder, pace, upsert_ratings
    )


def item_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`follow_item_totals`, which has one version per batch."""
    schema = "item_id string, raters bigint, total double, total_sq double"
    return VersionedTable(spark, f"{folder}/totals", schema)


def follow_item_totals(
    spark: SparkSession,
    puts: str,
    cells: str,
    master: str,
    folder: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Publish every item's rating totals after each batch, starting from the ratings in ``cells``.

    The state is a rating histogram per item. A changed rating moves one count between bins, so
    totals are never recomputed from all ratings, and replaced values leave no rounding error.
    """
    catalogue = Catalogue.read(spark, master)
    totals = item_totals_table(spark, folder)
    counts = VersionedTable(
        spark, f"{folder}/counts", "item_id string, rating double, raters bigint"
    )

    def update_totals(batch_df: DataFrame, tag: str) -> None:
        changes_df = merge_puts(batch_df, catalogue, folder, tag)
        deltas_df = changes_df.selectExpr(
            "item_id", "stack(2, rating, 1, replaced, -1) AS (rating, raters)"
        )
        counts_df = counts.replace(
            _net_rater_counts(union_all(counts.read(), deltas_df)), tag
        )
        totals.replace(_compute_item_totals(counts_df, catalogue), tag)

    initialize_rating_table(spark, cells, catalogue, folder)
    counts.initialize(
        _net_rater_counts(
            layouts.rating_table(spark, folder).read().selectExpr("*", "1 AS raters")
        )
    )
    totals.initialize(_compute_item_totals(counts.read(), catalogue))
    return for_each_batch(
        pace.follow(spark, puts, PUTS_SCHEMA), folder, pace, update_totals
    )


def follow_lists(
    spark: SparkSession,
    puts: str,
    cells: str,
    model: str,
    folder: str,
    list_length: int = LIST_LENGTH,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Refresh the recommendation list of every user who writes a rating, using a saved model."""
    catalogue, correlations = load_model(
        spark, f"{model}/items", f"{model}/correlation"
    )
    ratings = layouts.rating_table(spark, folder)
    lists = layouts.list_table(spark, folder)
    with alongside(spark, correlations.prepare):
        initialize_rating_table(spark, cells, catalogue, folder)

    def refresh_recommendations(batch_df: DataFrame, tag: str) -> None:
        merge_puts(batch_df, catalogue, folder, tag)
        user_filter = make_semi_join_filter(
            valid_puts(batch_df, catalogue), ["user_id"]
        )
        matrix = RatingMatrix.of(
            ratings.read(only=user_filter, near=batch_df), catalogue
        ).stored()
        lists.upsert(recommend(correlations, matrix, list_length), tag)

    return for_each_batch(
        pace.follow(spark, puts, PUTS_SCHEMA), folder, pace, refresh_recommendations
    )


def _net_rater_counts(counts_df: DataFrame) -> DataFrame:
    """Sum signed ``raters`` counts per item and non-zero rating, dropping groups that sum to zero."""
    net_counts_df = aggregate(
        counts_df.filter("rating != 0"), ["item_id", "rating"], "sum(raters) AS raters"
    )
    return net_counts_df.filter("raters != 0")


def _compute_item_totals(counts_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    return aggregate(
        counts_df.union(catalogue.items.selectExpr("item_id", "0D", "0L")),
        ["item_id"],
        "sum(raters) AS raters",
        "sum(raters * rating) AS total",
        "sum(raters * rating * rating) AS total_sq",
    )
