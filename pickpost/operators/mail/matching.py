"""Wildcard matching of saved searches to postings, implemented as an equi-join.

A search matches a posting if the region is equal and each of the three finer codes is equal or a
wildcard in the search. Joining on the region and filtering would produce a cross join within each
region. Instead, each posting is exploded into the search *patterns* that match it (at most eight)
and joined on the pattern, so the join produces only actual matches.

A pattern is the four codes joined by commas. Searches come from comma-separated lines, so their
codes contain no commas, and two patterns are equal only if all their codes are.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import balanced_join, lookup, hot_key_filter_from_counts
from pickpost.operators.merges import get_latest_rows
from pickpost.operators.ranking import with_running_total
from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, LOCATION_FIELDS, SEARCH_FIELDS
from pickpost.storage.scratch import materialize

# The code that means "any" in a search, and the prefix that distinguishes search fields from posting fields.
WILDCARD = "null"
SEARCH_PREFIX = "ms_"

REGION, *FINER_CODES = LOCATION_FIELDS

# Sort order for all job lists. The sort key is a string, so "9" comes before "10".
BEST_FIRST = ("kyubo_sort DESC", JOB_KEY)

# Ordering that determines a job's latest posting. A null timestamp sorts as the oldest.
POSTING_VERSION = ("posted_at", "line_id")

# The digest entry for a match, and its size in bytes including the newline.
ENTRY_TEXT = f"concat({JOB_KEY}, ' ', gyo_name)"
ENTRY_BYTES = f"(octet_length({ENTRY_TEXT}) + 1)"

_WILDCARD_LITERAL = f"'{WILDCARD}'"


def build_pattern(*codes: str) -> str:
    return " || ',' || ".join(codes)


def with_pattern(searches: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the ``pattern`` of each search."""
    return searches.selectExpr(
        *columns, f"{build_pattern(*LOCATION_FIELDS)} AS pattern"
    )


def explode_matching_patterns(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into one row per distinct ``pattern`` matching its location, keeping ``columns``.

    ``wildcards`` is a bitmask of the finer codes that are wildcards in the pattern.
    """
    code_options = [
        (f"if({code} = {_WILDCARD_LITERAL}, NULL, {code})", _WILDCARD_LITERAL)
        for code in FINER_CODES
    ]
    patterns = ", ".join(
        build_pattern(REGION, *codes) for codes in product(*code_options)
    )
    exploded = df.selectExpr(
        *columns, f"posexplode(array({patterns})) AS (wildcards, pattern)"
    )
    # Spark's size estimate ignores the 8x explode, so hint a sort-merge join to prevent a broadcast.
    return exploded.filter("pattern IS NOT NULL").hint("merge")


def explode_relaxed_patterns(searches: DataFrame, *columns: str) -> DataFrame:
    """Explode each search into ``step`` 0 to 3, with the last ``step`` codes of its ``pattern`` wildcarded."""
    relaxed_patterns = [
        build_pattern(
            *LOCATION_FIELDS[: len(LOCATION_FIELDS) - step], *[_WILDCARD_LITERAL] * step
        )
        for step in range(len(LOCATION_FIELDS))
    ]
    return searches.selectExpr(
        *columns, f"posexplode(array({', '.join(relaxed_patterns)})) AS (step, pattern)"
    )


def fit(
    patterns: DataFrame, postings: DataFrame, posting_columns: Sequence[str]
) -> DataFrame:
    """Join each row to the ``posting_columns`` of every posting that matches its ``pattern``."""
    return balanced_join(
        patterns, explode_matching_patterns(postings, *posting_columns), ["pattern"]
    )


def match_with_digest_sizes(
    patterns: DataFrame, postings: DataFrame, posting_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the matches as :func:`fit` does, plus each member's total ``entries`` and ``bytes``.

    Each match is weighted by its pattern's ``weight`` times its posting's ``lines``. A single
    aggregation pass detects both skewed patterns and skewed members without enumerating matches.
    """
    matched_patterns = materialize(
        lookup(patterns, _aggregate_postings_by_pattern(postings), ["pattern"])
    )
    posting_patterns = explode_matching_patterns(postings, *posting_columns)
    matches = balanced_join(
        matched_patterns.drop("entries", "bytes"),
        posting_patterns,
        ["pattern"],
        partners="offers",
    )
    sizes = aggregate(
        matched_patterns,
        [MEMBER_KEY],
        "sum(weight * entries) AS entries",
        "sum(weight * bytes) AS bytes",
    )
    return matches, sizes


def get_recipient_patterns(recipients: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each recipient's distinct patterns with the earliest ``saved_at`` (nulls first).

    ``weight`` is the number of entries that one matching posting produces: the member's recipient
    line count times the number of their search lines with the pattern.
    """
    patterns = aggregate(
        with_pattern(searches, MEMBER_KEY, "saved_at"),
        [MEMBER_KEY, "pattern"],
        "count(*) AS searches",
        "if(count(saved_at) = count(*), min(saved_at), NULL) AS saved_at",
    )
    recipient_patterns = lookup(
        patterns,
        aggregate(recipients, [MEMBER_KEY], "count(*) AS subscriptions"),
        [MEMBER_KEY],
    )
    return recipient_patterns.selectExpr(
        MEMBER_KEY, "pattern", "saved_at", "searches * subscriptions AS weight"
    )


def get_current_jobs(postings: DataFrame) -> DataFrame:
    """Return the latest posting for each job."""
    return get_latest_rows(postings, [JOB_KEY], POSTING_VERSION)


def join_recipient_searches(recipients: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each recipient line to every search line of the same member, prefixing the search fields."""
    prefixed_fields = [f"{name} AS {SEARCH_PREFIX}{name}" for name in SEARCH_FIELDS[1:]]
    joined = balanced_join(
        recipients.withColumnRenamed("line_id", "recipient_line_id"),
        searches.selectExpr("line_id AS search_line_id", *SEARCH_FIELDS),
        [MEMBER_KEY],
    )
    return joined.selectExpr(
        "recipient_line_id",
        "search_line_id",
        MEMBER_KEY,
        "mail",
        "mail_management_id",
        *prefixed_fields,
    )


def compute_digest_sizes(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute the ``entries`` and ``bytes`` of each member's digest without enumerating matches."""
    pattern_totals = _aggregate_postings_by_pattern(
        postings.selectExpr("*", "1L AS lines")
    )
    matched_searches = lookup(
        with_pattern(searches, MEMBER_KEY), pattern_totals, ["pattern"]
    )
    combined = union_all(matched_searches, recipients.select(MEMBER_KEY, "mail"))
    size_exprs = [
        f"sum({name}) * count(mail) AS {name}" for name in ("entries", "bytes")
    ]
    return aggregate(combined, [MEMBER_KEY], *size_exprs).filter("entries > 0")


def rank_matches(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return every match of a recipient, search and posting line, ranked per member in digest order."""
    line_ids = ["recipient_line_id", "search_line_id", "posting_line_id"]
    posting_columns = [JOB_KEY, "kyubo_sort", *FINER_CODES, "gyo_name"]
    recipient_searches = join_recipient_searches(recipients, searches)
    pattern_expr = build_pattern(*(SEARCH_PREFIX + code for code in LOCATION_FIELDS))
    matches, sizes = match_with_digest_sizes(
        recipient_searches.selectExpr(
            "*", f"{pattern_expr} AS pattern", "1L AS weight"
        ),
        postings.selectExpr("*", "line_id AS posting_line_id", "1L AS lines"),
        ["posting_line_id", *posting_columns],
    )
    fields = [
        *(
            name
            for name in recipient_searches.columns
            if name not in (*line_ids, MEMBER_KEY)
        ),
        *posting_columns,
    ]
    order_by = [*BEST_FIRST, "gyo_name", *reversed(line_ids)]
    is_hot = hot_key_filter_from_counts(sizes, [MEMBER_KEY], "entries")
    ranked = with_running_total(
        matches.select(*line_ids, MEMBER_KEY, *fields),
        [MEMBER_KEY],
        order_by,
        "1",
        "rank",
        is_hot,
    )
    return ranked.select(*line_ids, MEMBER_KEY, "rank", *fields)


def _aggregate_postings_by_pattern(postings: DataFrame) -> DataFrame:
    """Count matching rows per pattern as ``offers``, and sum ``entries`` and ``bytes`` weighted by ``lines``."""
    posting_patterns = explode_matching_patterns(
        postings, "lines", f"lines * {ENTRY_BYTES} AS bytes"
    )
    total_exprs = ["count(*) AS offers", "sum(lines) AS entries", "sum(bytes) AS bytes"]
    return aggregate(posting_patterns, ["pattern"], *total_exprs)
