"""Next-item transitions. Unlike correlation these are directional, such as from a book to its sequel."""

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.operators.ranking import top_n
from pickpost.sources.catalogue import Catalogue


def next_rated(ratings: DataFrame, catalogue: Catalogue, count: int = 10) -> DataFrame:
    """Return the items most often rated right after each item, with the number of ``users`` and their ``share``.

    Zero ratings are ignored and item id breaks timestamp ties. Both windows hold at most one row per item.
    """
    nonzero_ratings = catalogue.locate(ratings).filter(
        "item IS NOT NULL AND rating != 0"
    )
    window_spec = "PARTITION BY user_id ORDER BY written_at, item"
    transitions = nonzero_ratings.selectExpr(
        "item", f"lead(item) OVER ({window_spec}) AS next"
    )
    counts = aggregate(
        transitions.filter("next IS NOT NULL"), ["item", "next"], "count(*) AS users"
    )
    shares = counts.selectExpr(
        "*", "users / sum(users) OVER (PARTITION BY item) AS share"
    )
    ranked = top_n(shares, ["item"], ["users DESC", "next"], count)
    top_transitions = ranked.select("item", "rank", "next", "users", "share")
    return catalogue.label(top_transitions, item="item_id", next="next_item_id")
