"""Reports on searches, postings and mail volume.

The reports pre-aggregate by pattern and multiply the counts instead of enumerating every match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import balanced_join, lookup
from pickpost.operators.mail.matching import (
    FINER_CODES,
    REGION,
    WILDCARD,
    explode_matching_patterns,
    with_pattern,
    explode_relaxed_patterns,
)
from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, LOCATION_FIELDS
from pickpost.storage.scratch import materialize

# Placeholder for location codes below the rollup level.
ROLLUP_MARKER = "*"

# Maps each funnel stage to the number of trailing location codes not yet checked.
FUNNEL_STAGES = {
    "region_matches": 3,
    "after_area1": 2,
    "after_area2": 1,
    "after_sarea": 0,
}


def posting_reach(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count the search lines, members and recipients that each job reaches.

    A member may have several of a job's patterns, so summing audiences would double-count. The
    job's most popular pattern (its anchor) contributes a pre-aggregated count; only the members
    of its other patterns are enumerated and anti-joined against the anchor's.
    """
    recipient_ids = recipients.selectExpr(MEMBER_KEY, "true AS mailable").distinct()
    member_patterns = aggregate(
        with_pattern(searches, MEMBER_KEY),
        [MEMBER_KEY, "pattern"],
        "count(*) AS searches",
    )
    member_patterns = materialize(
        lookup(member_patterns, recipient_ids, [MEMBER_KEY], "left")
    )
    audience_exprs = ["count(*) AS members", "count(mailable) AS recipients"]
    audiences = aggregate(
        member_patterns, ["pattern"], "sum(searches) AS searches", *audience_exprs
    )

    job_audiences = materialize(
        lookup(
            explode_matching_patterns(postings, JOB_KEY), audiences, ["pattern"]
        ).distinct()
    )
    anchor_expr = "max(struct(members, recipients, pattern AS anchor)) AS largest"
    anchors = aggregate(
        job_audiences, [JOB_KEY], "sum(searches) AS searches", anchor_expr
    )
    anchors = anchors.select(JOB_KEY, "searches", "largest.*")

    candidates = lookup(
        job_audiences.select(JOB_KEY, "pattern"),
        anchors.select(JOB_KEY, "anchor"),
        [JOB_KEY],
    )
    candidates = balanced_join(
        candidates.filter("pattern != anchor"),
        member_patterns.drop("searches"),
        ["pattern"],
    )
    anchor_members = member_patterns.selectExpr(MEMBER_KEY, "pattern AS anchor")
    non_anchor_members = candidates.join(
        anchor_members, [MEMBER_KEY, "anchor"], "left_anti"
    ).select(JOB_KEY, MEMBER_KEY, "mailable")

    partial_counts = union_all(
        postings.select(JOB_KEY),
        anchors,
        aggregate(non_anchor_members.distinct(), [JOB_KEY], *audience_exprs),
    )
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("searches", "members", "recipients")
    ]
    return aggregate(partial_counts, [JOB_KEY], *total_exprs)


def search_hit_counts(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Count distinct jobs per search line and find the smallest relaxation that matches any job."""
    job_counts = aggregate(
        explode_matching_patterns(postings, JOB_KEY),
        ["pattern"],
        f"count(DISTINCT {JOB_KEY}) AS jobs",
    )
    saved_patterns = with_pattern(
        searches.select(*LOCATION_FIELDS).distinct(), *LOCATION_FIELDS
    )
    hits = lookup(
        explode_relaxed_patterns(saved_patterns, "pattern AS saved"),
        job_counts,
        ["pattern"],
    )
    min_relaxations = aggregate(
        hits, ["saved"], "min(step) AS widen_step", "min_by(jobs, step) AS found"
    )
    search_lines = with_pattern(searches, "line_id", MEMBER_KEY)
    return lookup(
        search_lines,
        min_relaxations.withColumnRenamed("saved", "pattern"),
        ["pattern"],
        "left",
    ).selectExpr(
        "line_id AS search_line_id",
        MEMBER_KEY,
        "if(widen_step = 0, found, 0) AS jobs",
        "widen_step",
        "coalesce(found, 0) AS widened_jobs",
    )


def member_mail_status(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Label each member in recipients or searches as ``mailed``, or with the first reason they get no digest."""
    posting_patterns = explode_matching_patterns(postings).distinct()
    regions = postings.selectExpr(REGION, "true AS in_region").distinct()
    search_lines = lookup(
        with_pattern(searches, MEMBER_KEY, REGION), regions, [REGION], "left"
    )
    search_lines = lookup(search_lines, posting_patterns, ["pattern"], "left")
    status_expr = """CASE
        WHEN count(mail) = 0 THEN 'not_recipient'
        WHEN count(pattern) = 0 THEN 'no_search'
        WHEN count(in_region) = 0 THEN 'no_posting_in_region'
        WHEN count(wildcards) = 0 THEN 'no_match'
        ELSE 'mailed' END AS status"""
    combined = union_all(recipients.select(MEMBER_KEY, "mail"), search_lines)
    return aggregate(
        combined,
        [MEMBER_KEY],
        "count(mail) AS subscriptions",
        "count(pattern) AS searches",
        status_expr,
    )


def redundant_searches(searches: DataFrame) -> DataFrame:
    """Find search lines covered by a broader search or an earlier duplicate from the same member.

    ``covered_by`` is the first covering line that is not itself redundant. A search can only be
    covered by the patterns that match its location (at most eight), so joining on those avoids a
    pairwise comparison of the member's searches. Any pattern covering one of them is also in that set.
    """
    search_keys = [MEMBER_KEY, *LOCATION_FIELDS]
    distinct_searches = aggregate(searches, search_keys, "min(line_id) AS first_line")
    member_patterns = with_pattern(distinct_searches, MEMBER_KEY, "first_line")
    covering_searches = explode_matching_patterns(distinct_searches, *search_keys).join(
        member_patterns, [MEMBER_KEY, "pattern"]
    )
    covering_lists = aggregate(
        covering_searches,
        search_keys,
        "collect_list(struct(wildcards, first_line)) AS covers",
    )
    is_broader = "other.wildcards != one.wildcards AND other.wildcards & one.wildcards = one.wildcards"
    broadest_expr = f"filter(covers, one -> NOT exists(covers, other -> {is_broader}))"
    first_covering = covering_lists.selectExpr(
        *search_keys, f"array_min({broadest_expr}.first_line) AS covered_by"
    )
    redundant = lookup(searches, first_covering, search_keys).filter(
        "line_id != covered_by"
    )
    return redundant.selectExpr("line_id AS search_line_id", MEMBER_KEY, "covered_by")


def area_supply_demand(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Roll up job, search and member counts by location, from the grand total (level 0) to level 4.

    A search is counted only at the levels above its first wildcard.
    """
    depth_expr = f"int(array_position(array({', '.join(FINER_CODES)}, '{WILDCARD}'), '{WILDCARD}'))"
    exploded = union_all(
        postings.selectExpr(
            *LOCATION_FIELDS,
            JOB_KEY,
            f"explode(sequence(0, {len(LOCATION_FIELDS)})) AS level",
        ),
        searches.selectExpr(
            *LOCATION_FIELDS, MEMBER_KEY, f"explode(sequence(0, {depth_expr})) AS level"
        ),
    )
    code_exprs = [
        f"if(level > {index}, {code}, '{ROLLUP_MARKER}') AS {code}"
        for index, code in enumerate(LOCATION_FIELDS)
    ]
    locations = exploded.selectExpr("level", *code_exprs, JOB_KEY, MEMBER_KEY)
    return aggregate(
        aggregate(locations, locations.columns, f"count({MEMBER_KEY}) AS lines"),
        ["level", *LOCATION_FIELDS],
        f"count({JOB_KEY}) AS jobs",
        "sum(lines) AS searches",
        f"count({MEMBER_KEY}) AS members",
        f"try_divide(count({MEMBER_KEY}), count({JOB_KEY})) AS members_per_job",
    )


def match_funnel(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count the digest entries remaining after each area code filter, per searched region."""
    subscriptions = aggregate(recipients, [MEMBER_KEY], "count(*) AS subscriptions")
    weighted_searches = lookup(searches, subscriptions, [MEMBER_KEY], "left")
    location_weights = aggregate(
        weighted_searches, LOCATION_FIELDS, "sum(subscriptions) AS weight"
    )
    posting_counts = aggregate(
        explode_matching_patterns(postings), ["pattern"], "count(*) AS lines"
    )
    matched = lookup(
        explode_relaxed_patterns(location_weights, REGION, "weight"),
        posting_counts,
        ["pattern"],
        "left",
    )
    stage_exprs = [
        f"coalesce(sum(weight * lines) FILTER (WHERE step = {step}), 0) AS {stage}"
        for stage, step in FUNNEL_STAGES.items()
    ]
    return aggregate(matched, [REGION], *stage_exprs)


def digest_size_percentiles(
    sizes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of digest ``entries`` and ``bytes`` with mergeable sketches, within 0.01% rank error."""
    measures = sizes.unpivot(MEMBER_KEY, ["entries", "bytes"], "measure", "size")
    quantiles = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    estimates_expr = f"percentile_approx(size, array({quantiles}), 10000) AS estimates"
    summary = aggregate(measures, ["measure"], "count(*) AS members", estimates_expr)
    percentile_literals = ", ".join(map(str, percentiles))
    inline_expr = f"inline(arrays_zip(array({percentile_literals}), estimates)) AS (percentile, estimate)"
    return summary.selectExpr("*", inline_expr).select(
        "measure", "percentile", "members", "estimate"
    )
