"""Queries for mail file ingestion, search matching, digests and reports."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.operators.mail import areas, history, identity, matching, reports
from pickpost.plans import loading, mailer
from pickpost.queries.inputs import Inputs
from pickpost.sources.mail import (
    POSTING_FIELDS,
    POSTINGS,
    RECIPIENT_FIELDS,
    SEARCH_FIELDS,
)
from pickpost.storage.scratch import scratch_path


def load_recipients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each recipient line with its validation status and, if valid, its typed fields."""
    recipients_path = Inputs(spark, sf_dir).mail.recipients_path
    validated_df = loading.load_recipients(
        spark, recipients_path, scratch_path(spark, "recipients")
    )
    return validated_df.select("line_id", "status", *RECIPIENT_FIELDS)


def load_saved_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved-search line with its validation status and, if valid, its parsed fields."""
    searches_path = Inputs(spark, sf_dir).mail.searches_path
    validated_df = loading.load_saved_searches(
        spark, searches_path, scratch_path(spark, "searches")
    )
    return validated_df.select("line_id", "status", *SEARCH_FIELDS)


def scan_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting line with its validation status and, if valid, its parsed fields."""
    lines_df = POSTINGS.read(spark, Inputs(spark, sf_dir).mail.postings_path)
    return POSTINGS.check(lines_df).select("line_id", "status", *POSTING_FIELDS)


def upsert_job_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the postings into a job table and return the latest record for each job."""
    postings_path = Inputs(spark, sf_dir).mail.postings_path
    return loading.merge_postings(spark, postings_path, scratch_path(spark, "jobs"))


def job_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job version with its validity interval (SCD Type 2), for auditing email content."""
    return history.build_job_history(Inputs(spark, sf_dir).mail.postings())


def recipient_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join recipients to their saved searches."""
    mail_files = Inputs(spark, sf_dir).mail
    return matching.join_recipient_searches(
        mail_files.recipients(), mail_files.searches()
    )


def wildcard_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all (recipient, search, posting) matches, ranked per member."""
    return matching.rank_matches(*Inputs(spark, sf_dir).mail.read())


def saved_search_digest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the mailer end to end and return one job digest per member, also written as text."""
    return mailer.write_digests(
        spark, *Inputs(spark, sf_dir).mail_paths, scratch_path(spark, "digests")
    )


def capped_mail_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Queue one email per member and valid address, with up to 20 distinct current jobs."""
    return mailer.queue_mails(
        spark, *Inputs(spark, sf_dir).mail_paths, scratch_path(spark, "outbox")
    )


def daily_digest_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill daily digests, including each job at most once per member."""
    output_path = scratch_path(spark, "backfill")
    return mailer.backfill_digests(
        spark, *Inputs(spark, sf_dir).mail_paths, output_path
    )


def posting_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the searches, members and recipients that match each job."""
    return reports.posting_reach(*Inputs(spark, sf_dir).mail.read())


def search_hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matching jobs per search and, if there are none, the area filters to relax for a match."""
    mail_files = Inputs(spark, sf_dir).mail
    return reports.search_hit_counts(mail_files.searches(), mail_files.postings())


def member_mail_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report why each member does or does not receive a digest."""
    return reports.member_mail_status(*Inputs(spark, sf_dir).mail.read())


def redundant_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find searches covered by another of the member's searches; these duplicate digest entries."""
    return reports.redundant_searches(Inputs(spark, sf_dir).mail.searches())


def area_supply_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare counts of jobs and searching members at each level of the area hierarchy."""
    mail_files = Inputs(spark, sf_dir).mail
    return reports.area_supply_demand(mail_files.searches(), mail_files.postings())


def match_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the digest entries remaining after each area filter, per region."""
    return reports.match_funnel(*Inputs(spark, sf_dir).mail.read())


def approx_digest_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate digest size percentiles in entries and bytes, for choosing a size limit."""
    return reports.digest_size_percentiles(
        matching.compute_digest_sizes(*Inputs(spark, sf_dir).mail.read())
    )


def recipient_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group member IDs into connected components linked by shared email addresses."""
    return identity.resolve_identity_groups(Inputs(spark, sf_dir).mail.recipients())


def related_search_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five related areas per area, ranked by correlation across members' searches."""
    return areas.related_areas(Inputs(spark, sf_dir).mail.searches())


def suggest_jobs_in_related_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest up to three jobs per recipient from the top-scoring area they have not searched."""
    return areas.suggest_jobs(*Inputs(spark, sf_dir).mail.read())
