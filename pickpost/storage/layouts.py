"""Definitions of the tables persisted between runs, each stored under its job's directory."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, POSTING_FIELDS
from pickpost.sources.ratings import RATING_FAMILY
from pickpost.sources.tables import CELLS_SCHEMA, read_table
from pickpost.storage.table import VersionedTable


def cell_store(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the wide-column store, with one row per user, column family and qualifier.

    Every recommender run rewrites all score cells, so the compaction threshold is low.
    """
    keys = ["user_id", "family", "qualifier"]
    return VersionedTable(
        spark, f"{base_dir}/cells", CELLS_SCHEMA, keys, compact_after=4
    )


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the rating column family from a cell store or from a plain Parquet export of one."""
    store = cell_store(spark, path)
    family_filter = f"family = '{RATING_FAMILY}'"
    if store.versions():
        return store.read_where(family_filter)
    return read_table(spark, path, CELLS_SCHEMA).filter(family_filter)


def rating_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the table of current ratings, each with its source write and previous value (``replaced``)."""
    schema = (
        "user_id string, item_id string, rating double, written_at timestamp, put_id bigint,"
        " replaced double"
    )
    return VersionedTable(spark, f"{base_dir}/ratings", schema, ["user_id", "item_id"])


def list_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the table of recommendation lists. An upsert replaces a user's whole list."""
    schema = "user_id string, rank bigint, item_id string, score double"
    return VersionedTable(spark, f"{base_dir}/lists", schema, ["user_id"])


def job_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the table holding the latest posting record for each job."""
    fields = ", ".join(f"{name} string" for name in POSTING_FIELDS)
    schema = f"{fields}, posted_at timestamp, line_id bigint"
    return VersionedTable(spark, f"{base_dir}/jobs", schema, [JOB_KEY])


def outbox(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the outbox table, with one row per queued email."""
    schema = f"{MEMBER_KEY} bigint, mail string, jobs bigint, body string"
    return VersionedTable(spark, f"{base_dir}/mails", schema)


def sent_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the history of jobs sent per member and day, with the job details as emailed."""
    schema = f"mail_date date, {MEMBER_KEY} bigint, kyubo_sort string, {JOB_KEY} string, gyo_name string"
    return VersionedTable(spark, f"{base_dir}/sent", schema)
