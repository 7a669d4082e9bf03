"""Streaming jobs that match job postings with saved searches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpost.concurrency import alongside
from pickpost.functions.expressions import to_microseconds, time_bucket, utc_day
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import (
    balanced_join,
    hot_key_filter,
    make_semi_join_filter,
)
from pickpost.operators.mail.digests import count_and_collect_top_jobs
from pickpost.operators.mail.matching import (
    fit,
    get_recipient_patterns,
    explode_matching_patterns,
    with_pattern,
)
from pickpost.operators.ranking import with_running_total
from pickpost.sources.mail import (
    JOB_KEY,
    MEMBER_KEY,
    LOCATION_FIELDS,
    POSTINGS,
    SEARCHES,
    MailFiles,
)
from pickpost.sources.tables import is_table
from pickpost.storage.quarantine import quarantine
from pickpost.storage.scratch import materialize
from pickpost.storage.table import VersionedTable
from pickpost.streaming.runner import Pace, for_each_batch

# A search matches postings published up to this long before or after it was saved.
MATCH_WINDOW = timedelta(hours=72)


def alert_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table that :func:`follow_job_alerts` appends to."""
    return VersionedTable(
        spark,
        f"{folder}/alerts",
        f"{MEMBER_KEY} bigint, {JOB_KEY} string",
        [JOB_KEY, MEMBER_KEY],
    )


def follow_job_alerts(
    spark: SparkSession,
    recipients: str,
    searches: str,
    postings: str,
    folder: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append to ``alerts`` the first time a job matches one of a recipient's searches.

    Lines with too few fields go to ``quarantine``. Searches are read once, at startup. Every batch
    counts both sides of its join, and looks up existing alerts only for its own jobs.
    """
    patterns_df = _load_search_patterns(
        MailFiles(spark, recipients, searches, postings)
    )
    alerts = alert_table(spark, folder)

    def append_alerts(lines_df: DataFrame, tag: str) -> None:
        lines_df = _with_unique_line_ids(lines_df, postings)
        with alongside(
            spark,
            lambda: quarantine(POSTINGS.broken(lines_df), f"{folder}/quarantine", tag),
        ):
            postings_df = POSTINGS.valid(lines_df)
            existing_df = alerts.read(
                only=make_semi_join_filter(postings_df, [JOB_KEY]), near=postings_df
            )
            matches_df = (
                fit(patterns_df, postings_df, [JOB_KEY])
                .select(MEMBER_KEY, JOB_KEY)
                .distinct()
            )
            alerts.append(
                matches_df.join(existing_df, [MEMBER_KEY, JOB_KEY], "left_anti"), tag
            )

    return for_each_batch(
        pace.follow_lines(spark, postings, POSTINGS.schema), folder, pace, append_alerts
    )


def daily_lists_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`follow_daily_top_jobs`."""
    schema = f"{MEMBER_KEY} bigint, mail_date date, jobs bigint, top_jobs array<string>"
    return VersionedTable(spark, f"{folder}/lists", schema, [MEMBER_KEY, "mail_date"])


def follow_daily_top_jobs(
    spark: SparkSession,
    recipients: str,
    searches: str,
    postings: str,
    folder: str,
    list_length: int = 5,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain each recipient's top jobs per UTC day. A batch rewrites only the affected lists."""
    patterns_df = _load_search_patterns(
        MailFiles(spark, recipients, searches, postings)
    )
    lists = daily_lists_table(spark, folder)
    schema = f"{MEMBER_KEY} bigint, mail_date date, {JOB_KEY} string, kyubo_sort string"
    hits = VersionedTable(spark, f"{folder}/hits", schema, order="mail_date")
    posting_cols = ["mail_date", JOB_KEY, "kyubo_sort"]
    max_sort_key = "max(kyubo_sort) AS kyubo_sort"

    def upsert_daily_lists(batch_df: DataFrame, tag: str) -> None:
        new_hits_df = hits.append(
            fit(
                patterns_df,
                aggregate(
                    batch_df, [JOB_KEY, "mail_date", *LOCATION_FIELDS], max_sort_key
                ),
                posting_cols,
            ),
            tag,
        )
        existing_df = _filter_to_batch_range(
            hits.read_before(tag), batch_df, "mail_date"
        )
        affected_df = existing_df.transform(
            make_semi_join_filter(new_hits_df, lists.keys)
        )
        jobs_df = aggregate(
            union_all(new_hits_df, affected_df), [*lists.keys, JOB_KEY], max_sort_key
        )
        lists.upsert(count_and_collect_top_jobs(jobs_df, lists.keys, list_length), tag)

    postings_df = _stream_timestamped_postings(spark, postings, pace).selectExpr(
        "*", f"{utc_day('posted_at')} AS mail_date"
    )
    return for_each_batch(
        postings_df.select(*LOCATION_FIELDS, *posting_cols),
        folder,
        pace,
        upsert_daily_lists,
    )


def fresh_matches_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table that :func:`follow_new_searches` appends to."""
    schema = f"search_line_id bigint, posting_line_id bigint, {MEMBER_KEY} bigint, knsk_mgr_no string, {JOB_KEY} string"
    return VersionedTable(spark, f"{folder}/matches", schema)


def follow_new_searches(
    spark: SparkSession, searches: str, postings: str, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Join searches to matching postings within 72 hours either way, regardless of arrival order.

    A match is written in the batch where its second line arrives. Earlier lines are stored in a
    table, from which each batch reads only the relevant time range. Spark's stream-stream join would
    keep all lines for a hot pattern in one state partition, which cannot be split. Searches must
    be provided as a line table, because the text format has no ``saved_at`` timestamp.
    """
    if not is_table(searches):
        raise ValueError(
            f"{searches} is text, which has no saving times; give a .parquet table of lines"
        )
    searches_df = SEARCHES.valid(
        pace.follow_lines(spark, searches, SEARCHES.schema)
    ).filter("saved_at IS NOT NULL")
    postings_df = _stream_timestamped_postings(spark, postings, pace)
    events_df = union_all(
        searches_df.selectExpr(
            "line_id",
            "unix_micros(saved_at) AS moment",
            *LOCATION_FIELDS,
            MEMBER_KEY,
            "knsk_mgr_no",
        ),
        postings_df.selectExpr(
            "line_id", "unix_micros(posted_at) AS moment", *LOCATION_FIELDS, JOB_KEY
        ),
    )
    history = VersionedTable(spark, f"{folder}/lines", events_df.schema, order="moment")
    matches = fresh_matches_table(spark, folder)

    def append_matches(batch_df: DataFrame, tag: str) -> None:
        batch_df = _with_unique_line_ids(batch_df, postings)
        existing_df = _filter_to_batch_range(
            history.read_before(tag), batch_df, "moment", to_microseconds(MATCH_WINDOW)
        )
        with alongside(
            spark, lambda: history.append(batch_df.sortWithinPartitions("moment"), tag)
        ):
            new_search_matches_df = _join_within_window(
                batch_df, batch_df.union(existing_df)
            )
            matches.append(
                new_search_matches_df.union(_join_within_window(existing_df, batch_df)),
                tag,
            )

    return for_each_batch(events_df, folder, pace, append_matches)


def _join_within_window(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the searches in ``left_df`` to the postings in ``right_df`` within ``MATCH_WINDOW``.

    The join key includes a time bucket as wide as a search's full range, so each search spans two.
    """
    window_micros = to_microseconds(MATCH_WINDOW)
    first_bucket = time_bucket(
        f"timestamp_micros(moment - {window_micros})", 2 * MATCH_WINDOW
    )
    searches_df = with_pattern(
        left_df.filter(f"{MEMBER_KEY} IS NOT NULL"),
        f"explode(array({first_bucket}, {first_bucket} + 1)) AS slot",
        "moment AS saved",
        "line_id AS search_line_id",
        MEMBER_KEY,
        "knsk_mgr_no",
    )
    postings_df = explode_matching_patterns(
        right_df.filter(f"{JOB_KEY} IS NOT NULL"),
        f"{time_bucket('timestamp_micros(moment)', 2 * MATCH_WINDOW)} AS slot",
        "moment AS posted",
        "line_id AS posting_line_id",
        JOB_KEY,
    )
    return balanced_join(searches_df, postings_df, ["pattern", "slot"]).filter(
        f"abs(posted - saved) <= {window_micros}"
    )


def _filter_to_batch_range(
    stored_df: DataFrame, batch_df: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter stored rows to the batch's range of ``column``, using literal bounds for predicate pushdown."""
    lower_bound, upper_bound = batch_df.selectExpr(
        f"min({column}) - {margin}", f"max({column}) + {margin}"
    ).first()
    return stored_df.filter(stored_df[column].between(lower_bound, upper_bound))


def _with_unique_line_ids(lines_df: DataFrame, source_path: str) -> DataFrame:
    """Assign unique IDs, stable across replays, to duplicate text lines that arrive with the same ID."""
    if is_table(source_path):
        return lines_df
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS place")
    numbered_df = with_running_total(
        indexed_df,
        ["line_id"],
        ["place"],
        "1",
        "copy",
        hot_key_filter(lines_df, ["line_id"]),
    )
    unique_id = F.expr("if(copy = 1, line_id, xxhash64(line_id, copy))")
    return materialize(
        numbered_df.withColumn("line_id", unique_id).select(*lines_df.columns)
    )


def _load_search_patterns(inputs: MailFiles) -> DataFrame:
    return materialize(
        get_recipient_patterns(inputs.recipients(), inputs.searches()).select(
            MEMBER_KEY, "pattern"
        )
    )


def _stream_timestamped_postings(
    spark: SparkSession, postings: str, pace: Pace
) -> DataFrame:
    return POSTINGS.valid(pace.follow_lines(spark, postings, POSTINGS.schema)).filter(
        "posted_at IS NOT NULL"
    )
