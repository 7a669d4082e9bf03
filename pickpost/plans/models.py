"""Jobs that train a model or compute a summary from ratings and save it to a new folder."""

import logging
from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pickpost.concurrency import alongside
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.evaluation import (
    TEST_CASE_COLUMNS,
    evaluate_methods,
    with_test_cases,
)
from pickpost.operators.recommend.factors import TasteModel, recommend_unseen_items
from pickpost.operators.recommend.lists import lists_to_ranked_rows
from pickpost.operators.recommend.segments import taste_segments
from pickpost.operators.recommend.sketches import daily_rater_sketches
from pickpost.operators.recommend.stars import RatingModel
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import (
    cell_ratings,
    valid_puts,
    valid_ratings,
    written_before,
)
from pickpost.sources.tables import PUTS_SCHEMA, read_table
from pickpost.storage.files import publish_tables, publishing, write_table, write_tables
from pickpost.storage.layouts import read_cells

log = logging.getLogger(__name__)


def train_rating_model(
    spark: SparkSession, cells: str, master: str, cutoff: datetime, output: str
) -> DataFrame:
    """Train a rating prediction model on positive ratings before ``cutoff``, and evaluate on the rest.

    Saves the model's tables, the saved model's ``predictions`` for the holdout set, and a
    ``report`` of error metrics. Returns the predictions.
    """
    with publishing(spark, output) as staging_dir:
        training, holdout = _split(spark, cells, master, cutoff)
        model = _save_and_reload(spark, RatingModel.fit(training), staging_dir)
        predictions = model.predict(holdout.select("user_id", "item_id", "rating"))
        _write_metrics_report(
            model.errors(write_table(predictions, f"{staging_dir}/predictions")),
            staging_dir,
        )
    return read_table(spark, f"{output}/predictions", predictions.schema)


def train_taste_model(
    spark: SparkSession,
    cells: str,
    master: str,
    cutoff: datetime,
    output: str,
    list_length: int = 10,
) -> DataFrame:
    """Train an implicit-feedback model on positive ratings before ``cutoff``, and evaluate on the rest.

    Saves the model's tables, recommendation ``lists`` of unseen items, and a ``report`` comparing
    their hits with a popularity baseline. Returns the recommendations.
    """
    with publishing(spark, output) as staging_dir:
        training, holdout = _split(spark, cells, master, cutoff)
        catalogue = training.catalogue
        model = _save_and_reload(spark, TasteModel.fit(training), staging_dir)
        item_factors = model.item_matrix(catalogue)
        recommendations = lists_to_ranked_rows(
            recommend_unseen_items(item_factors, model.users, list_length), catalogue
        )
        with alongside(
            spark, lambda: recommendations.write.parquet(f"{staging_dir}/lists")
        ):
            test_cases = with_test_cases(
                model.users, holdout, catalogue, training.moments, list_length
            )
            predictions = recommend_unseen_items(
                item_factors, test_cases, list_length, carry=TEST_CASE_COLUMNS
            )
            _write_metrics_report(
                evaluate_methods(
                    predictions,
                    {"factors": "items", "popularity": "popular"},
                    list_length,
                ),
                staging_dir,
            )
    return read_table(spark, f"{output}/lists", recommendations.schema)


def segment_users(
    spark: SparkSession, cells: str, master: str, output: str, segments: int = 12
) -> DataFrame:
    """Cluster users by their positive ratings. Saves ``centres`` and ``members``; returns the latter."""
    matrix = RatingMatrix.of_positive(
        cell_ratings(read_cells(spark, cells)), Catalogue.read(spark, master)
    )
    clusters = taste_segments(matrix.stored(), segments)
    publish_tables(spark, output, members=clusters.members, centres=clusters.centres)
    return read_table(spark, f"{output}/members", clusters.members.schema)


def sketch_raters(
    spark: SparkSession, puts: str, master: str, output: str
) -> DataFrame:
    """Save and return ``daily`` sketches of each item's distinct raters, mergeable without rereading the log."""
    sketches = daily_rater_sketches(
        valid_puts(read_table(spark, puts, PUTS_SCHEMA), Catalogue.read(spark, master))
    )
    publish_tables(spark, output, daily=sketches)
    return read_table(spark, f"{output}/daily", sketches.schema)


def _split(
    spark: SparkSession, cells: str, master: str, cutoff: datetime
) -> tuple[RatingMatrix, DataFrame]:
    """Split positive ratings at ``cutoff`` into a training matrix and a holdout DataFrame of later ratings."""
    cells_df = read_cells(spark, cells)
    catalogue = Catalogue.read(spark, master)
    is_before_cutoff = written_before(cutoff)
    training = RatingMatrix.of_positive(
        cell_ratings(cells_df).filter(is_before_cutoff), catalogue
    )
    return training.stored(), valid_ratings(cells_df, catalogue).filter(
        f"rating > 0 AND NOT {is_before_cutoff}"
    )


def _save_and_reload[Model](spark: SparkSession, model: Model, folder: str) -> Model:
    """Write a model's tables, and return a copy of the model backed by the saved files."""
    tables = {field.name: getattr(model, field.name) for field in fields(model)}
    write_tables(spark, folder, **tables)
    reloaded_tables = {
        name: read_table(spark, f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }
    return replace(model, **reloaded_tables)


def _write_metrics_report(metrics: DataFrame, folder: str) -> None:
    for row in write_table(metrics, f"{folder}/report").collect():
        log.info("held-out result: %s", row.asDict())
