"""Version history (SCD Type 2) of reposted jobs."""

from pyspark.sql import DataFrame

from pickpost.operators.joins import hot_key_filter
from pickpost.operators.merges import get_latest_rows
from pickpost.operators.ranking import with_running_total
from pickpost.sources.mail import JOB_KEY, POSTING_FIELDS
from pickpost.storage.scratch import materialize


def build_job_history(postings: DataFrame) -> DataFrame:
    """Return one row per job and posting time, with the record in effect from then until ``valid_to``.

    A version with a null timestamp sorts first, and the current version has a null ``valid_to``.
    Versions are numbered and self-joined to their successors, which, unlike ``lead``, lets a job
    with very many versions be split across tasks.
    """
    versions = get_latest_rows(postings, [JOB_KEY, "posted_at"], ["line_id"])
    is_hot = hot_key_filter(postings, [JOB_KEY])
    numbered_versions = materialize(
        with_running_total(versions, [JOB_KEY], ["posted_at"], "1", "version", is_hot)
    )
    end_times = numbered_versions.filter("version > 1").selectExpr(
        JOB_KEY, "version - 1 AS version", "posted_at AS valid_to"
    )
    return numbered_versions.join(end_times, [JOB_KEY, "version"], "left").selectExpr(
        JOB_KEY,
        "version",
        "posted_at AS valid_from",
        "valid_to",
        *POSTING_FIELDS[1:],
        "line_id"
    )
