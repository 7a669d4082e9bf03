"""Queries that run the streaming jobs to completion over the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.plans.recommender import save_model
from pickpost.queries.inputs import Inputs
from pickpost.storage import layouts
from pickpost.storage.scratch import scratch_path
from pickpost.streaming import activity, postings, ratings
from pickpost.streaming.runner import await_all


def stream_rating_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the latest ratings from the write log alone, handling late and duplicate events."""
    inputs = Inputs(spark, sf_dir)
    output_dir = scratch_path(spark, "stream")
    await_all(
        ratings.follow_ratings(spark, inputs.puts_path, inputs.master_path, output_dir)
    )
    return layouts.rating_table(spark, output_dir).read().drop("replaced")


def stream_item_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally maintain per-item rating totals as ratings are updated and retracted."""
    inputs = Inputs(spark, sf_dir)
    output_dir = scratch_path(spark, "stream")
    paths = inputs.puts_path, inputs.cells_path, inputs.master_path
    await_all(ratings.follow_item_totals(spark, *paths, output_dir))
    return ratings.item_totals_table(spark, output_dir).read()


def stream_rescore_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute top-100 lists for users with new writes, using a model trained on the stored ratings."""
    inputs = Inputs(spark, sf_dir)
    output_dir = scratch_path(spark, "stream")
    model_path = scratch_path(spark, "model")
    save_model(
        spark,
        inputs.cells_path,
        inputs.master_path,
        model_path,
        require_two_users=False,
    )
    await_all(
        ratings.follow_lists(
            spark, inputs.puts_path, inputs.cells_path, model_path, output_dir
        )
    )
    return layouts.list_table(spark, output_dir).read()


def stream_trending_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most rated items per one-day window, sliding every six hours."""
    inputs = Inputs(spark, sf_dir)
    output_dir = scratch_path(spark, "stream")
    await_all(
        activity.follow_trends(spark, inputs.puts_path, inputs.master_path, output_dir)
    )
    return activity.trending_items(
        activity.window_counts_table(spark, output_dir).read()
    )


def stream_rating_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's rating writes, allowing gaps of at most 30 minutes within a session."""
    inputs = Inputs(spark, sf_dir)
    output_dir = scratch_path(spark, "stream")
    await_all(
        activity.follow_sessions(
            spark, inputs.puts_path, inputs.master_path, output_dir
        )
    )
    return activity.read_sessions(spark, output_dir)


def stream_job_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per recipient and job as postings arrive."""
    output_dir = scratch_path(spark, "stream")
    await_all(
        postings.follow_job_alerts(spark, *Inputs(spark, sf_dir).mail_paths, output_dir)
    )
    return postings.alert_table(spark, output_dir).read()


def stream_daily_top_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each recipient's top five matching jobs per day as postings arrive."""
    output_dir = scratch_path(spark, "stream")
    await_all(
        postings.follow_daily_top_jobs(
            spark, *Inputs(spark, sf_dir).mail_paths, output_dir
        )
    )
    return postings.daily_lists_table(spark, output_dir).read()


def stream_new_search_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join newly saved searches to matching postings published up to 72 hours before or after them."""
    files = Inputs(spark, sf_dir).mail
    output_dir = scratch_path(spark, "stream")
    await_all(
        postings.follow_new_searches(
            spark, files.searches_path, files.postings_path, output_dir
        )
    )
    return postings.fresh_matches_table(spark, output_dir).read()
