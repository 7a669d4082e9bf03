"""Command-line interface. Each job is a subcommand with arguments derived from its function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from pickpost.plans import loading, mailer, models, recommender, refresh
from pickpost.queries import items, mail, purchases, recommendations, store, streams
from pickpost.session import build_session
from pickpost.storage.files import publishing
from pickpost.streaming import activity, postings, ratings
from pickpost.streaming.runner import Pace, await_all

type Jobs = Sequence[Callable]

QUERIES = {
    name: function
    for module in (items, mail, purchases, recommendations, store, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a named query on a directory of tables and write the result to a new Parquet directory."""
    with publishing(spark, output) as staging_dir:
        QUERIES[name](spark, tables).write.parquet(staging_dir)


JOBS = (
    recommender.run_recommender,
    recommender.fill_store,
    recommender.save_model,
    recommender.score_store,
    recommender.export_vectors,
    refresh.start_model,
    refresh.refresh_model,
    models.train_rating_model,
    models.train_taste_model,
    models.segment_users,
    models.sketch_raters,
    mailer.write_digests,
    mailer.queue_mails,
    mailer.backfill_digests,
    loading.create_store,
    loading.import_wide_rows,
    loading.load_ratings,
    loading.apply_rating_puts,
    loading.load_recipients,
    loading.load_saved_searches,
    loading.merge_postings,
    ratings.follow_ratings,
    ratings.follow_item_totals,
    ratings.follow_lists,
    activity.follow_trends,
    activity.follow_sessions,
    postings.follow_job_alerts,
    postings.follow_daily_top_jobs,
    postings.follow_new_searches,
    query,
)


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "pickpost"
) -> None:
    arguments = vars(build_parser(jobs, program).parse_args(argv))
    job = arguments.pop("job")
    if "every" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("every"), arguments.pop("files_per_batch")
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pickpost").setLevel(logging.INFO)
    result = job(build_session(f"{program} {job.__name__}"), **arguments)
    if "pace" in arguments:
        await_all(result)


def build_parser(
    jobs: Jobs = JOBS, program: str = "pickpost"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        converter = instant if param_type is datetime else param_type
        flag = "--" + parameter.name.replace("_", "-")
        if param_type is Pace:
            parser.add_argument(
                "--every", help='keep running, with a batch every "1 minute", say'
            )
            parser.add_argument("--files-per-batch", type=int)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is not inspect.Parameter.empty:
            parser.add_argument(flag, type=converter, default=parameter.default)
        elif job is query and parameter.name == "name":
            parser.add_argument(
                "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
            )
        else:
            parser.add_argument(parameter.name, type=converter)
