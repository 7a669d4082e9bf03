"""Queries for scoring items and for generating, explaining and evaluating recommendations."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.concurrency import alongside
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend import (
    evaluation,
    families,
    lists,
    lookalikes,
    reasons,
    routes,
    scoring,
)
from pickpost.operators.store.scores import parse_score_cells, wide_score_rows
from pickpost.operators.store.writes import with_puts
from pickpost.plans import models, recommender
from pickpost.queries.inputs import HOLDOUT_START, Inputs
from pickpost.queries.store import create_working_store
from pickpost.sources.ratings import valid_puts
from pickpost.storage.scratch import scratch_path


def recommend_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the recommender end to end and return each user's top 100 items as written to the store."""
    inputs = Inputs(spark, sf_dir)
    score_cells_df = recommender.run_recommender(
        spark, create_working_store(inputs), inputs.master_path
    )
    return parse_score_cells(score_cells_df).drop("rank")


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top 100 items using current ratings and a model saved a month earlier."""
    inputs = Inputs(spark, sf_dir)
    model_path = scratch_path(spark, "model")
    with alongside(spark, lambda: create_working_store(inputs)) as (store_future,):
        paths = inputs.cells_path, inputs.master_path, model_path
        recommender.save_model(
            spark, *paths, before=HOLDOUT_START, require_two_users=False
        )
    score_cells_df = recommender.score_store(
        spark, store_future.result(), f"{model_path}/items", f"{model_path}/correlation"
    )
    return parse_score_cells(score_cells_df).drop("qualifier")


def recommend_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top 100 items in long format, without writing to the store."""
    return routes.top_k_items(Inputs(spark, sf_dir).matrix().stored())


def scores_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per user with ``item:score`` in the columns ``score0`` to ``score99``."""
    matrix = Inputs(spark, sf_dir).matrix().stored()
    return wide_score_rows(
        routes.top_k_lists(matrix), matrix.catalogue, lists.LIST_LENGTH
    )


def score_all_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every user-item pair."""
    return scoring.score_all(*Inputs(spark, sf_dir).model())


def recommend_unrated_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unrated items per user, falling back to popularity for users without ratings."""
    model, matrix = Inputs(spark, sf_dir).model()
    return lists.lists_to_ranked_rows(
        lists.unrated_lists(model, matrix), matrix.catalogue
    )


def recommend_from_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unrated items per user from a model pruned to 20 neighbours per item."""
    matrix = Inputs(spark, sf_dir).matrix().stored()
    return lists.neighbour_picks(routes.top_k_neighbours(matrix), matrix)


def diversified_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select ten items from each user's top 100, with at most one per cluster of correlated items."""
    return families.recommend_diverse_items(*Inputs(spark, sf_dir).model())


def explain_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three ratings that contribute most to each of a user's top ten items."""
    return reasons.explain(*Inputs(spark, sf_dir).model())


def item_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's campaign audience: the 100 top-scoring users who have not rated it."""
    return scoring.audience(*Inputs(spark, sf_dir).model())


def approx_score_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 95th percentiles of user scores for each item."""
    return scoring.score_cutoffs(*Inputs(spark, sf_dir).model())


def recommendation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each item's frequency and mean rank in the top-100 lists."""
    return evaluation.compute_coverage(*Inputs(spark, sf_dir).model())


def recommendation_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rank changes in the top-10 lists after applying the write log."""
    inputs = Inputs(spark, sf_dir)
    stored_ratings_df = inputs.ratings()
    catalogue = inputs.catalogue()

    def recommend_top_10(ratings_df: DataFrame) -> DataFrame:
        return routes.top_k_lists(RatingMatrix.of(ratings_df, catalogue).stored(), 10)

    with alongside(spark, lambda: recommend_top_10(stored_ratings_df)) as (
        old_lists_future,
    ):
        new_lists_df = recommend_top_10(
            with_puts(stored_ratings_df, valid_puts(inputs.puts(), catalogue))
        )
    return evaluation.find_rank_changes(
        old_lists_future.result(), new_lists_df, catalogue
    )


def holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the recommender against a popularity baseline, holding out the last month's ratings."""
    inputs = Inputs(spark, sf_dir)
    return evaluation.evaluate_on_holdout(
        inputs.ratings(), inputs.catalogue(), HOLDOUT_START
    )


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per user without comparing all pairs."""
    return lookalikes.similar_users(Inputs(spark, sf_dir).positive_matrix().stored())


def recommend_from_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's nearest neighbours and top ten unrated items by those neighbours' ratings."""
    matrix = Inputs(spark, sf_dir).positive_matrix().stored()
    return lookalikes.recommend_from_users(matrix, lookalikes.similar_users(matrix))


def identical_rating_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group users with identical ratings; a match on many ratings suggests duplicate accounts."""
    return lookalikes.identical_users(Inputs(spark, sf_dir).matrix())


def factor_rating_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last month's ratings with predictions from a factor model trained on earlier data."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "stars")
    return models.train_rating_model(
        spark, inputs.cells_path, inputs.master_path, HOLDOUT_START, output_path
    )


def factor_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen items per user by factorising implicit feedback before the last month."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "tastes")
    return models.train_taste_model(
        spark, inputs.cells_path, inputs.master_path, HOLDOUT_START, output_path
    )


def user_taste_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into twelve preference segments and report their distance to the centroid."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "segments")
    return models.segment_users(
        spark, inputs.cells_path, inputs.master_path, output_path
    )
