"""Queries for item rating statistics and item-item relationships."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.concurrency import alongside
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend import (
    bias,
    factors,
    families,
    routes,
    rules,
    sequences,
    similarity,
    sketches,
    walks,
)
from pickpost.operators.store import audits
from pickpost.plans import models, recommender, refresh
from pickpost.queries.inputs import HOLDOUT_START, Inputs
from pickpost.sources.ratings import nullify_ratings_unless, written_before
from pickpost.storage.scratch import scratch_path


def item_rating_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's rater count, rating sums, mean and standard deviation over all users."""
    inputs = Inputs(spark, sf_dir)
    return audits.item_profiles(inputs.cells(), inputs.catalogue())


def item_gram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the non-zero entries of the item Gram matrix, from which the correlation model is derived."""
    return similarity.product_sums(Inputs(spark, sf_dir).matrix())


def item_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute co-rater counts and cosine and Jaccard similarity for co-rated item pairs."""
    return similarity.cooccurrence(Inputs(spark, sf_dir).matrix().stored())


def item_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the recommender's model: the Pearson correlation of every item pair over all users."""
    inputs = Inputs(spark, sf_dir)
    model_path = scratch_path(spark, "model")
    return recommender.save_model(
        spark, inputs.cells_path, inputs.master_path, model_path
    )


def refresh_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the correlation model from the stored ratings, then update it incrementally from the write log."""
    inputs = Inputs(spark, sf_dir)
    model_path = scratch_path(spark, "model")
    refresh.start_model(spark, inputs.cells_path, inputs.master_path, model_path)
    return refresh.refresh_model(spark, inputs.puts_path, model_path)


def correlation_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each item's correlation drift over the last month (the holdout period) to detect a stale model."""
    inputs = Inputs(spark, sf_dir)
    ratings = inputs.ratings()
    catalogue = inputs.catalogue()

    def fit_model(training_ratings: DataFrame) -> ItemMatrix:
        return similarity.correlation(
            RatingMatrix.of(training_ratings, catalogue).stored()
        )

    with alongside(spark, lambda: fit_model(ratings)) as (current_model_future,):
        baseline_model = fit_model(
            nullify_ratings_unless(ratings, written_before(HOLDOUT_START))
        )
    return similarity.drift(baseline_model, current_model_future.result(), catalogue)


def item_rank_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each item pair, for ordinal rating scales."""
    inputs = Inputs(spark, sf_dir)
    catalogue = inputs.catalogue()
    model = similarity.rank_correlation(inputs.ratings(), catalogue)
    return similarity.correlation_table(model, catalogue).filter("item_i < item_j")


def corater_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of each item pair using only the users who rated both items."""
    return similarity.corater_correlation(Inputs(spark, sf_dir).matrix().stored())


def similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's 20 nearest neighbours by correlation, excluding the item itself."""
    return routes.similar_items(Inputs(spark, sf_dir).matrix().stored())


def item_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster items into connected components, linking pairs with a correlation of at least 0.3."""
    matrix = Inputs(spark, sf_dir).matrix().stored()
    return families.cluster_items(
        similarity.correlation(matrix, for_positive=True), matrix.catalogue
    )


def item_principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's coordinates on the top five principal components of the correlation model."""
    model, matrix = Inputs(spark, sf_dir).model()
    return factors.principal_components(model, matrix.catalogue)


def item_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules (up to three antecedents) from ratings >= 4, with support, confidence and lift."""
    inputs = Inputs(spark, sf_dir)
    high_ratings = RatingMatrix.of(
        nullify_ratings_unless(inputs.ratings(), "rating >= 4"), inputs.catalogue()
    )
    return rules.association_rules(high_ratings.stored())


def next_rated_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten items that users most often rate immediately after each item."""
    inputs = Inputs(spark, sf_dir)
    return sequences.next_rated(inputs.ratings(), inputs.catalogue())


def related_items_by_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten related items per item by random walk, which can also reach items with no co-raters."""
    return walks.related_by_random_walk(Inputs(spark, sf_dir).positive_matrix())


def rating_bias_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a rating baseline that separates user bias from item bias."""
    return bias.fit_rating_baselines(Inputs(spark, sf_dir).positive_matrix().stored())


def approx_similar_item_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find highly similar item pairs, estimating similarity from a weighted sample of the ratings."""
    inputs = Inputs(spark, sf_dir)
    return sketches.similar_pairs(inputs.ratings(), inputs.catalogue())


def approx_item_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each item's distinct rater count from the write log, per day and overall."""
    inputs = Inputs(spark, sf_dir)
    output_path = scratch_path(spark, "sketches")
    return sketches.estimate_raters(
        models.sketch_raters(spark, inputs.puts_path, inputs.master_path, output_path)
    )
