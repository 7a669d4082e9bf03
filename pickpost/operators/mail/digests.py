"""Render matches as email digests.

A digest is the member ID, a comma, and one line per entry: the job ID, a space and the
business name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pickpost import limits
from pickpost.functions.expressions import collect_sorted_list, utc_day
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import lookup
from pickpost.operators.mail.matching import (
    BEST_FIRST,
    ENTRY_BYTES,
    ENTRY_TEXT,
    get_current_jobs,
    fit,
    match_with_digest_sizes,
    get_recipient_patterns,
)
from pickpost.operators.ranking import with_running_total, top_n
from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, LOCATION_FIELDS
from pickpost.storage.scratch import materialize

ENTRY_COLUMNS = ("kyubo_sort", JOB_KEY, "gyo_name")

# Maximum number of copies of an entry streamed from a single row.
COPIES_PER_ROW = 1_000

# Size of the chunks in which an oversized digest is shuffled to its writer task.
PIECE_BYTES = 1 << 18

_ENTRY_ORDER = (*BEST_FIRST, "gyo_name")
_SALUTATION = f"concat({MEMBER_KEY}, ',')"


def assemble_digests(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per member and ``per`` group, with the ``entries`` count and the ``digest`` text.

    Each input row represents ``copies`` identical entries.
    """
    lines_expr = _repeat_line(ENTRY_TEXT, "copies")
    order_by = ", ".join(_ENTRY_ORDER)
    body_expr = f"listagg({lines_expr}, chr(10)) WITHIN GROUP (ORDER BY {order_by})"
    return aggregate(
        entries,
        [*per, MEMBER_KEY],
        "sum(copies) AS entries",
        f"{_SALUTATION} || {body_expr} AS digest",
    )


@dataclass(frozen=True)
class Digests:
    """Assembled digests of ``ordinary`` size, plus the entries of those too large to assemble in memory."""

    per: tuple[str, ...]
    ordinary: DataFrame
    long_entries: DataFrame | None

    @classmethod
    def compose(
        cls, entries: DataFrame, sizes: DataFrame, per: tuple[str, ...] = ()
    ) -> "Digests":
        """Assemble all but the oversized digests. ``sizes`` holds the ``bytes`` of each digest."""
        keys, long_entries = [*per, MEMBER_KEY], None
        oversized_keys = sizes.filter(
            f"bytes > {limits.DIGEST_BYTES.of(entries.sparkSession)}"
        ).select(*keys)
        if not oversized_keys.isEmpty():
            oversized_keys = materialize(oversized_keys)
            long_entries = materialize(
                lookup(entries, oversized_keys, keys, "left_semi")
            )
            entries = lookup(entries, oversized_keys, keys, "left_anti")
        return cls(per, materialize(assemble_digests(entries, per)), long_entries)

    def rows(self) -> DataFrame:
        """Return all digests as :func:`assemble_digests` does. Even an oversized digest must fit in one value."""
        if self.long_entries is None:
            return self.ordinary
        return self.ordinary.union(assemble_digests(self.long_entries, self.per))

    def text(self) -> DataFrame:
        """Return ``text`` rows for a text sink, keeping each digest contiguous within one partition.

        An oversized digest is never collected, so it may be larger than memory. Its entries are
        sorted across the cluster, and the writer task only has to order the numbered chunks.
        """
        lines = self.ordinary.selectExpr(*self.per, MEMBER_KEY, "digest AS text")
        if self.long_entries is not None:
            lines = union_all(lines, self._long_lines())
            if self.per:
                # A partitioned sink would otherwise run an unstable sort on its partition columns alone.
                lines = lines.sortWithinPartitions(*self.per, MEMBER_KEY, "start")
        return lines.select(*self.per, "text")

    def _long_lines(self) -> DataFrame:
        keys = [*self.per, MEMBER_KEY]
        size_expr = f"copies * {ENTRY_BYTES}"
        end_offsets = with_running_total(
            self.long_entries, keys, _ENTRY_ORDER, size_expr, "end", is_hot="true"
        )
        runs = end_offsets.selectExpr(
            "*", f"explode(sequence(copies, 1L, -{COPIES_PER_ROW})) AS remaining"
        )
        runs = runs.selectExpr(
            *keys,
            f"end - remaining * {ENTRY_BYTES} AS start",
            f"start DIV {PIECE_BYTES} AS piece",
            f"struct(start AS start, {ENTRY_TEXT} AS line,"
            f" least(remaining, {COPIES_PER_ROW}) AS copies) AS run",
        )
        chunks = aggregate(
            runs, [*keys, "piece"], f"{collect_sorted_list('run', by='start')} AS runs"
        )
        sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, "piece")
        text_expr = f"if(start = 0, {_SALUTATION}, '') || {_repeat_line('line', 'copies')} AS text"
        return sorted_chunks.selectExpr(*keys, "inline(runs)").selectExpr(
            *keys, "start", text_expr
        )


def build_full_digests(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> Digests:
    """Build each member's digest, with an entry for every match.

    Duplicate input lines produce duplicate entries. They are counted before the join and the counts
    are multiplied, so duplicates add nothing to the cost of the join.
    """
    posting_counts = aggregate(
        postings, [*LOCATION_FIELDS, *ENTRY_COLUMNS], "count(*) AS lines"
    )
    matches, sizes = match_with_digest_sizes(
        get_recipient_patterns(recipients, searches),
        posting_counts,
        [*ENTRY_COLUMNS, "lines"],
    )
    return Digests.compose(
        matches.selectExpr(MEMBER_KEY, *ENTRY_COLUMNS, "weight * lines AS copies"),
        sizes,
    )


def collect_top_jobs(
    jobs: DataFrame, group: Sequence[str], count: int, value_expr: str = JOB_KEY
) -> DataFrame:
    """Collect ``value_expr`` for each group's top jobs into ``top_jobs``. Jobs must be distinct per group."""
    top_jobs = top_n(jobs, group, BEST_FIRST, count)
    return aggregate(
        top_jobs, group, f"{collect_sorted_list(value_expr, by='rank')} AS top_jobs"
    )


def count_and_collect_top_jobs(
    jobs: DataFrame, group: Sequence[str], count: int, value_expr: str = JOB_KEY
) -> DataFrame:
    """Like :func:`collect_top_jobs`, but also return each group's total job count as ``jobs``."""
    # Counting the sort key keeps both branches on the same columns, so Spark computes the jobs once.
    job_counts = aggregate(jobs, group, "count(kyubo_sort) AS jobs")
    return job_counts.join(
        collect_top_jobs(jobs, group, count, value_expr).hint("merge"), list(group)
    )


def build_capped_mails(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame, max_jobs: int = 20
) -> DataFrame:
    """Build one email per member and valid address, listing their top distinct matches among current jobs."""
    addresses = (
        recipients.filter("contains(mail, '@')").select(MEMBER_KEY, "mail").distinct()
    )
    matches = fit(
        get_recipient_patterns(addresses, searches),
        get_current_jobs(postings),
        ENTRY_COLUMNS,
    )
    top_jobs = count_and_collect_top_jobs(
        matches.select(MEMBER_KEY, *ENTRY_COLUMNS).distinct(),
        [MEMBER_KEY],
        max_jobs,
        ENTRY_TEXT,
    )
    mails = lookup(addresses, top_jobs.hint("merge"), [MEMBER_KEY])
    return mails.selectExpr(
        MEMBER_KEY, "mail", "jobs", "array_join(top_jobs, chr(10)) AS body"
    )


def find_first_mailings(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the entry and ``mail_date`` of the earliest eligible posting for each recipient and job.

    A posting is eligible if it matches a search the recipient saved at or before the posting time.
    """
    dated_postings = postings.filter("posted_at IS NOT NULL")
    first_line_expr = "min(struct(posted_at, line_id, kyubo_sort, gyo_name)) AS line"
    posting_lines = aggregate(
        dated_postings, [JOB_KEY, *LOCATION_FIELDS, "posted_at"], first_line_expr
    )
    matches = fit(
        get_recipient_patterns(recipients, searches), posting_lines, [JOB_KEY, "line"]
    )
    eligible_matches = matches.filter("saved_at IS NULL OR saved_at <= line.posted_at")
    return aggregate(
        eligible_matches, [MEMBER_KEY, JOB_KEY], "min(line) AS line"
    ).selectExpr(
        f"{utc_day('line.posted_at')} AS mail_date",
        MEMBER_KEY,
        "line.kyubo_sort",
        JOB_KEY,
        "line.gyo_name",
    )


def _repeat_line(line: str, copies: str) -> str:
    return f"if({copies} = 1, {line}, {line} || repeat(chr(10) || {line}, int({copies} - 1)))"
