"""Area recommendations from saved searches, with members as users and areas as items.

An area is a region and a first-level code. The number of areas grows with the data, so the sparse
model is used.
"""

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.operators.joins import lookup
from pickpost.operators.mail.digests import collect_top_jobs
from pickpost.operators.mail.matching import WILDCARD
from pickpost.operators.sparse.lists import similar_items, top_items
from pickpost.operators.sparse.model import Selection, SparseModel
from pickpost.sources.mail import JOB_KEY, MEMBER_KEY, LOCATION_FIELDS

AREA_COLUMNS = LOCATION_FIELDS[:2]

# Area IDs use the lowest possible bytes as a separator, so they sort in the same order as code pairs.
_NUL = "chr(0)"
_ESCAPED_NUL = "chr(0) || chr(1)"
_SEPARATOR = "chr(0) || chr(0)"
_AREA_ID = f" || {_SEPARATOR} || ".join(
    f"replace({code}, {_NUL}, {_ESCAPED_NUL})" for code in AREA_COLUMNS
)


def related_areas(searches: DataFrame, count: int = 5) -> DataFrame:
    """Return the most correlated areas for each area, computed over all members with a search."""
    model = _build_area_model(searches)
    area_pairs = similar_items(model, count).toDF("a", "rank", "b", "corr")
    member_areas = model.ratings.select("user_id", "item_id")
    members = lookup(member_areas.toDF("user_id", "a"), area_pairs, ["a"])
    shared_members = members.join(member_areas.toDF("user_id", "b"), ["user_id", "b"])
    area_pairs = aggregate(
        shared_members, area_pairs.columns, "count(*) AS shared_members"
    )
    return area_pairs.selectExpr(
        *_parse_area_codes("a"),
        "rank",
        *_parse_area_codes("b", prefix="related_"),
        "shared_members",
        "corr",
    )


def suggest_jobs(
    recipients: DataFrame, searches: DataFrame, postings: DataFrame, count: int = 3
) -> DataFrame:
    """Recommend the top jobs in the highest-scoring area that each recipient has not searched.

    The area must have a posting and share at least one member with an area the recipient searched.
    """
    area_postings = postings.selectExpr(f"{_AREA_ID} AS item_id", JOB_KEY, "kyubo_sort")
    model = _build_area_model(searches, offered=area_postings)
    recipient_ids = recipients.selectExpr(f"{MEMBER_KEY} AS user_id").distinct()
    profiles = lookup(model.ratings, recipient_ids, ["user_id"]).toDF(
        "owner", "item_id", "weight"
    )
    top_areas = top_items(
        model, profiles, Selection(1, skip_own=True, linked_only=True)
    )
    jobs = aggregate(
        area_postings, ["item_id", JOB_KEY], "max(kyubo_sort) AS kyubo_sort"
    )
    suggestions = lookup(
        top_areas, collect_top_jobs(jobs, ["item_id"], count), ["item_id"]
    )
    return suggestions.selectExpr(
        f"owner AS {MEMBER_KEY}", *_parse_area_codes("item_id"), "score", "top_jobs"
    )


def _build_area_model(
    searches: DataFrame, offered: DataFrame | None = None
) -> SparseModel:
    """Fit a model with a rating of 1 per member and searched area. Wildcard-only members still count as users."""
    area_searches = searches.filter(f"{AREA_COLUMNS[-1]} != '{WILDCARD}'")
    ratings = area_searches.selectExpr(
        f"{MEMBER_KEY} AS user_id", f"{_AREA_ID} AS item_id", "1D AS rating"
    ).distinct()
    return SparseModel.fit(ratings, searches.select(MEMBER_KEY).distinct(), offered)


def _parse_area_codes(area_id: str, prefix: str = "") -> list[str]:
    return [
        f"replace(split_part({area_id}, {_SEPARATOR}, {position}), {_ESCAPED_NUL}, {_NUL}) AS {prefix}{code}"
        for position, code in enumerate(AREA_COLUMNS, start=1)
    ]
