"""Streaming activity metrics from the write log: trending items and user sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickpost.functions.expressions import to_microseconds, time_bucket
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import make_semi_join_filter
from pickpost.operators.ranking import top_n
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.ratings import valid_puts
from pickpost.sources.tables import PUTS_SCHEMA
from pickpost.storage.table import VersionedTable
from pickpost.streaming.runner import Pace, for_each_batch

WINDOW, SLIDE = "24 hours", "6 hours"

# Writes that take longer than this to reach the log are treated as replays and excluded from trends.
MAX_DELAY = timedelta(hours=24)

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)


def window_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`follow_trends`, with put counts per item and window."""
    schema = "window_start timestamp, item_id string, puts bigint, mean_rating double"
    return VersionedTable(
        spark, f"{folder}/windows", schema, ["window_start", "item_id"]
    )


def follow_trends(
    spark: SparkSession, puts: str, master: str, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Count on-time positive ratings per item in sliding one-day event-time windows."""
    puts_df = valid_puts(
        pace.follow(spark, puts, PUTS_SCHEMA), Catalogue.read(spark, master)
    )
    is_on_time = f"unix_micros(arrived_at) - unix_micros(written_at) <= {to_microseconds(MAX_DELAY)}"
    counts_df = (
        puts_df.filter(f"rating > 0 AND {is_on_time}")
        .dropDuplicates(["put_id"])
        .groupBy(F.window("written_at", WINDOW, SLIDE), "item_id")
        .agg(F.count("*").alias("puts"), F.avg("rating").alias("mean_rating"))
        .selectExpr("window.start AS window_start", "item_id", "puts", "mean_rating")
    )
    return for_each_batch(
        counts_df,
        folder,
        pace,
        window_counts_table(spark, folder).upsert,
        mode="update",
    )


def trending_items(counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently rated items in each window of :func:`window_counts_table`."""
    ranked_df = top_n(counts_df, ["window_start"], ["puts DESC", "item_id"], limit)
    return ranked_df.select("window_start", "rank", "item_id", "puts", "mean_rating")


def session_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`follow_sessions`. An upsert replaces all of a user's sessions."""
    schema = "user_id string, first_at timestamp, last_at timestamp, puts bigint, items array<string>"
    return VersionedTable(spark, f"{folder}/sessions", schema, ["user_id"])


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored sessions, each with its ``distinct_items`` count."""
    sessions_df = session_table(spark, folder).read()
    return sessions_df.selectExpr(
        "* EXCEPT (items)", "bigint(size(items)) AS distinct_items"
    )


def follow_sessions(
    spark: SparkSession, puts: str, master: str, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Sessionize each user's rating writes. A late write can merge two stored sessions.

    Spark's session windows need a watermark to emit incremental results, and would sort all
    writes from a shared account in one task. Instead, writes are pre-aggregated into gap-sized
    time buckets, which never span two sessions, so each user has at most 48 rows per day.
    """
    catalogue = Catalogue.read(spark, master)
    table = session_table(spark, folder)

    def upsert_sessions(batch_df: DataFrame, tag: str) -> None:
        partial_sessions_df = aggregate(
            batch_df.selectExpr(
                "*", f"{time_bucket('written_at', SESSION_GAP)} AS slot"
            ),
            ["user_id", "slot"],
            "min(written_at) AS first_at",
            "max(written_at) AS last_at",
            "count(*) AS puts",
            "collect_set(item_id) AS items",
        )
        existing_df = table.read(
            only=make_semi_join_filter(batch_df, table.keys), near=batch_df
        )
        table.upsert(merge_sessions(union_all(partial_sessions_df, existing_df)), tag)

    puts_df = valid_puts(
        pace.follow(spark, puts, PUTS_SCHEMA), catalogue
    ).dropDuplicates(["put_id"])
    return for_each_batch(
        puts_df.select("user_id", "item_id", "written_at"),
        folder,
        pace,
        upsert_sessions,
    )


def merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = "PARTITION BY user_id ORDER BY first_at, last_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_expr = f"unix_micros(first_at) - unix_micros({previous_end})"
    flagged_df = partial_sessions_df.selectExpr(
        "*", f"{gap_expr} > {to_microseconds(SESSION_GAP)} AS opens"
    )
    merged_df = aggregate(
        flagged_df.selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS session"),
        ["user_id", "session"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(puts) AS puts",
        "array_distinct(flatten(collect_list(items))) AS items",
    )
    return merged_df.drop("session")
