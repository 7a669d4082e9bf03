"""Email digest jobs. Inputs are text files, or Parquet line tables when timestamps are required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpost.concurrency import alongside
from pickpost.functions.expressions import utc_day
from pickpost.functions.frames import aggregate
from pickpost.operators.mail import digests
from pickpost.operators.mail.matching import ENTRY_BYTES
from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, MailFiles
from pickpost.storage import files, layouts

# Readers of a text folder skip names that start with an underscore.
QUARANTINE = "_quarantine"

DAY_PREFIX = "mail_date="


def write_digests(
    spark: SparkSession, recipients: str, searches: str, postings: str, output: str
) -> DataFrame:
    """Write one digest of matching jobs per member to a new text folder, and return the digests.

    Invalid lines are written to its ``_quarantine/lines`` subfolder. The folder is published only once complete.
    """
    inputs = MailFiles(spark, recipients, searches, postings)
    with files.publishing(spark, output) as staging_dir:
        with alongside(
            spark,
            lambda: inputs.quarantine().write.parquet(
                f"{staging_dir}/{QUARANTINE}/lines"
            ),
        ):
            full_digests = digests.build_full_digests(*inputs.read())
        full_digests.text().write.mode("append").text(staging_dir)
    return full_digests.rows()


def queue_mails(
    spark: SparkSession,
    recipients: str,
    searches: str,
    postings: str,
    folder: str,
    max_jobs: int = 20,
) -> DataFrame:
    """Append an email of up to ``max_jobs`` jobs per member and address to the outbox in ``folder``.

    Emails are deduplicated against the outbox by member, address and body hash. Returns the outbox.
    """
    mails = digests.build_capped_mails(
        *MailFiles(spark, recipients, searches, postings).read(), max_jobs
    )
    outbox = layouts.outbox(spark, folder)
    body_hash = "sha2(body, 256) AS content"
    queued = outbox.read().selectExpr(MEMBER_KEY, "mail", body_hash)
    outbox.append(
        mails.selectExpr("*", body_hash).join(queued, queued.columns, "left_anti")
    )
    return outbox.read()


def backfill_digests(
    spark: SparkSession, recipients: str, searches: str, postings: str, folder: str
) -> DataFrame:
    """Backfill digests for each date with postings, sending each job to a member at most once.

    All unprocessed dates are computed in one pass and recorded in the ``sent`` table. Each recorded
    date is then written as a text partition under ``days``. Recorded dates are immutable, and a rerun
    writes only the missing partitions. Returns the digests for all recorded dates.
    """
    inputs = MailFiles(spark, recipients, searches, postings)
    sent_table = layouts.sent_table(spark, folder)
    already_sent = sent_table.read()
    pending_postings = inputs.postings()
    if sent_table.versions():
        processed_dates = [
            row.mail_date
            for row in already_sent.select("mail_date").distinct().collect()
        ]
        pending_postings = pending_postings.filter(
            ~F.expr(utc_day("posted_at")).isin(processed_dates)
        )
    first_mailings = digests.find_first_mailings(
        inputs.recipients(), inputs.searches(), pending_postings
    )
    sent_table.append(
        first_mailings.join(already_sent, [MEMBER_KEY, JOB_KEY], "left_anti")
    )

    entries = sent_table.read().selectExpr("*", "1L AS copies")
    days_dir = f"{folder}/days"
    written_dates = [
        name.removeprefix(DAY_PREFIX) for name in _day_folders(spark, days_dir)
    ]
    is_written = F.expr("string(mail_date)").isin(written_dates)
    new_digests = _write_daily_digests(entries.filter(~is_written), days_dir)
    existing_digests = digests.assemble_digests(
        entries.filter(is_written), ["mail_date"]
    )
    return new_digests.union(existing_digests).withColumnRenamed("entries", "jobs")


def _day_folders(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in files.list_names(spark, folder) if name.startswith(DAY_PREFIX)
    ]


def _write_daily_digests(entries: DataFrame, folder: str) -> DataFrame:
    """Build digests from the entries, write them as text partitioned by ``mail_date``, and return them."""
    spark = entries.sparkSession
    digest_sizes = aggregate(
        entries, ["mail_date", MEMBER_KEY], f"sum({ENTRY_BYTES}) AS bytes"
    )
    daily_digests = digests.Digests.compose(entries, digest_sizes, per=("mail_date",))
    with files.staging(spark, folder) as staging_dir:
        daily_digests.text().write.partitionBy("mail_date").text(staging_dir)
        for partition in _day_folders(spark, staging_dir):
            files.move(spark, f"{staging_dir}/{partition}", f"{folder}/{partition}")
    return daily_digests.rows()
