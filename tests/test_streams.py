"""Tests that streaming jobs match batch results despite out-of-order input, a mid-batch failure and a restart."""

import random
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pickpost import limits
from pickpost.plans.loading import initialize_rating_table
from pickpost.plans.recommender import save_model
from pickpost.queries import streams_sql
from pickpost.queries.inputs import Inputs
from pickpost.storage import files, layouts
from pickpost.storage.quarantine import read_quarantine
from pickpost.streaming import activity, postings, ratings
from pickpost.streaming.runner import Pace, await_all
from tests.support import Stopped, assert_matches_sql, collect_sorted_rows
from tests.tables import JULY, generate_edge_case_tables, write_table, write_tables

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_INPUT_BATCHES = 3
STREAMED_TABLES = ("rating_puts", "search_lines", "posting_lines")


class StreamHarness:
    """Writes input tables as batches of randomly ordered rows and runs a streaming job over them."""

    def __init__(self, spark, base_dir: Path, stop_before: Callable):
        self.spark = spark
        self.folder = base_dir
        self.state = str(base_dir / "state")
        self.stop_before = stop_before
        self.puts, self.searches, self.postings = (
            f"{base_dir}/{table}.parquet" for table in STREAMED_TABLES
        )

    def deliver(self, batch_id: int) -> None:
        for table in STREAMED_TABLES:
            rows = generate_edge_case_tables()[table]
            random.Random(5).shuffle(rows)
            write_table(
                self.folder / f"{table}.parquet/{batch_id}.parquet",
                table,
                rows[batch_id::NUM_INPUT_BATCHES],
            )

    def run(self, job: Callable, *input_paths: str, stop_at: str) -> None:
        """Fail the second micro-batch before it writes to table ``stop_at``, then restart and run to completion."""
        self.deliver(0)
        self.deliver(1)
        self.stop_before(f"/{stop_at}/", "batch1")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            await_all(
                job(self.spark, *input_paths, self.state, pace=ONE_FILE_PER_BATCH)
            )
        self.deliver(2)
        await_all(job(self.spark, *input_paths, self.state, pace=ONE_FILE_PER_BATCH))


@pytest.fixture
def feed(spark, tmp_path, stop_before):
    return StreamHarness(spark, tmp_path, stop_before)


@pytest.fixture
def inputs(spark, odd_tables):
    return Inputs(spark, odd_tables)


def test_rating_upserts(spark, inputs, feed):
    feed.run(ratings.follow_ratings, feed.puts, inputs.master_path, stop_at="ratings")
    ratings_df = layouts.rating_table(spark, feed.state).read().drop("replaced")
    assert_matches_sql(ratings_df, streams_sql.LATEST_PUTS, inputs.folder)
    rejected_ids = [
        row.put_id
        for row in read_quarantine(spark, f"{feed.state}/quarantine").collect()
    ]
    assert rejected_ids and len(set(rejected_ids)) == len(rejected_ids)


def test_item_totals(spark, inputs, feed):
    feed.run(
        ratings.follow_item_totals,
        feed.puts,
        inputs.cells_path,
        inputs.master_path,
        stop_at="totals",
    )
    totals_table = ratings.item_totals_table(spark, feed.state)
    assert_matches_sql(totals_table.read(), streams_sql.ITEM_TOTALS, inputs.folder)
    assert [version.tag for version in totals_table.versions()] == [
        None,
        "batch0",
        "batch1",
        "batch2",
    ]


def test_rescored_recommendations(spark, inputs, feed, tiny_limits):
    model_dir = f"{feed.folder}/model"
    save_model(spark, inputs.cells_path, inputs.master_path, model_dir)
    feed.run(
        ratings.follow_lists, feed.puts, inputs.cells_path, model_dir, stop_at="lists"
    )
    recommendations_df = layouts.list_table(spark, feed.state).read()
    assert_matches_sql(recommendations_df, streams_sql.RESCORED_LISTS, inputs.folder)


def test_trends(spark, inputs, feed):
    feed.run(activity.follow_trends, feed.puts, inputs.master_path, stop_at="windows")
    trends_df = activity.trending_items(
        activity.window_counts_table(spark, feed.state).read()
    )
    assert_matches_sql(trends_df, streams_sql.TRENDING_ITEMS, inputs.folder)


def test_recovers_from_failure_between_write_and_batch_commit(
    spark, inputs, feed, monkeypatch
):
    original_move = files.move

    def move_then_fail(spark, source, target):
        original_move(spark, source, target)
        raise Stopped(target)

    feed.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(files, "move", move_then_fail)
        await_all(
            activity.follow_trends(spark, feed.puts, inputs.master_path, feed.state)
        )
    feed.deliver(1)
    feed.deliver(2)
    await_all(activity.follow_trends(spark, feed.puts, inputs.master_path, feed.state))
    trends_df = activity.trending_items(
        activity.window_counts_table(spark, feed.state).read()
    )
    assert_matches_sql(trends_df, streams_sql.TRENDING_ITEMS, inputs.folder)


def test_sessions(spark, inputs, feed):
    feed.run(
        activity.follow_sessions, feed.puts, inputs.master_path, stop_at="sessions"
    )
    assert_matches_sql(
        activity.read_sessions(spark, feed.state), streams_sql.SESSIONS, inputs.folder
    )


def test_daily_top_jobs(spark, inputs, feed):
    feed.run(
        postings.follow_daily_top_jobs,
        *inputs.mail_paths[:2],
        feed.postings,
        stop_at="lists",
    )
    top_jobs_df = postings.daily_lists_table(spark, feed.state).read()
    assert_matches_sql(top_jobs_df, streams_sql.DAILY_TOP_JOBS, inputs.folder)


@pytest.mark.parametrize("table", ["matches", "lines"])
def test_new_search_matches(spark, inputs, feed, table):
    feed.run(postings.follow_new_searches, feed.searches, feed.postings, stop_at=table)
    matches_df = postings.fresh_matches_table(spark, feed.state).read()
    assert_matches_sql(matches_df, streams_sql.FRESH_MATCHES, inputs.folder)


def test_job_alerts(spark, inputs, feed):
    feed.run(
        postings.follow_job_alerts,
        *inputs.mail_paths[:2],
        feed.postings,
        stop_at="alerts",
    )
    alerts_table = postings.alert_table(spark, feed.state)
    assert (
        0
        < alerts_table.read(as_of=1).count()
        < alerts_table.read(as_of=2).count()
        < alerts_table.read().count()
    )
    assert_matches_sql(alerts_table.read(), streams_sql.JOB_ALERTS, inputs.folder)
    assert read_quarantine(spark, f"{feed.state}/quarantine").count() == 2


def test_job_alerts_from_text_files(spark, inputs, feed):
    posting_lines = [
        line for _, line, _ in generate_edge_case_tables()["posting_lines"]
    ]
    text_dir = feed.folder / "text"
    text_dir.mkdir()
    for batch_id in range(2):
        (text_dir / f"{batch_id}.tsv").write_text(
            "\n".join(posting_lines[batch_id::2]), "utf-8"
        )
    await_all(
        postings.follow_job_alerts(
            spark, *inputs.mail_paths[:2], str(text_dir), feed.state, ONE_FILE_PER_BATCH
        )
    )
    assert_matches_sql(
        postings.alert_table(spark, feed.state).read(),
        streams_sql.JOB_ALERTS,
        inputs.folder,
    )


def test_job_alerts_split_join_key_skewed_only_by_micro_batch(
    spark, feed, configure, written_plans
):
    configure({limits.ROWS_PER_TASK: 500})
    data_dir = write_tables(
        feed.folder / "hot",
        recipient_lines=[(i, f"{i},a@x.test,1") for i in range(10)],
        search_lines=[(i, f"{i},S,0,13,null,null,null", None) for i in range(10)],
        posting_lines=[(i, f"J{i}\t1\t13\ta\tb\tc\tshop", None) for i in range(300)],
    )
    await_all(
        postings.follow_job_alerts(
            spark, *Inputs(spark, data_dir).mail_paths, feed.state
        )
    )
    assert postings.alert_table(spark, feed.state).read().count() == 3_000
    assert any("right_parts" in plan for plan in written_plans)


def test_duplicate_text_postings_are_preserved_and_text_searches_are_rejected(
    spark, feed
):
    text_path = feed.folder / "postings.tsv"
    text_path.write_text("J1\t1\t13\ta\tb\tc\tshop\n" * 3)
    saved_searches = [(1, "7,S,0,13,null,null,null", datetime.now(timezone.utc))]
    searches_path = write_table(
        feed.folder / "saved.parquet", "search_lines", saved_searches
    )
    await_all(
        postings.follow_new_searches(spark, searches_path, str(text_path), feed.state)
    )
    matches_df = postings.fresh_matches_table(spark, feed.state).read()
    assert (
        matches_df.count()
        == matches_df.select("posting_line_id").distinct().count()
        == 3
    )
    with pytest.raises(ValueError, match="no saving times"):
        postings.follow_new_searches(spark, str(text_path), str(text_path), feed.state)


def test_single_user_batch_reads_only_matching_ratings_bucket(
    spark, sample_tables, feed, configure
):
    configure({limits.BUCKET_BYTES: 4_000, limits.BROADCAST_BYTES: 0})
    inputs = Inputs(spark, sample_tables)
    table = layouts.rating_table(spark, feed.state)
    initialize_rating_table(spark, inputs.cells_path, inputs.catalogue(), feed.state)
    existing_row = table.read().selectExpr("*", "input_file_name() AS file").first()
    other_files = [
        file
        for file in Path(table.path).glob("*/*/*.parquet")
        if str(file) not in existing_row.file
    ]
    assert len(other_files) >= 7
    # Corrupt the other buckets' files so that the batch fails if it reads any of them.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    put = (1, existing_row.user_id, existing_row.item_id, "9", JULY, JULY)
    write_table(Path(feed.puts) / "0.parquet", "rating_puts", [put])
    await_all(ratings.follow_ratings(spark, feed.puts, inputs.master_path, feed.state))
    assert collect_sorted_rows(table.written_after(1).select("rating", "replaced")) == [
        (9, existing_row.rating)
    ]
