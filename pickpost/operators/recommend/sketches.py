"""Approximate distinct rater counts and highly similar item pairs, using sketches and sampling."""

from pyspark.sql import DataFrame

from pickpost.functions.expressions import hash_bucket, double, utc_day
from pickpost.functions.frames import aggregate
from pickpost.operators.matrix.ratings import DOT, RatingMatrix
from pickpost.sources.catalogue import Catalogue

# 2**14 registers give a standard error below 1%.
SKETCH_BITS = 14
ALL_DAYS = "all"

_SAMPLING_BUCKETS = 1 << 30


def daily_rater_sketches(puts: DataFrame) -> DataFrame:
    """Count distinct valid ``puts`` and build a HyperLogLog ``sketch`` of their users per item and UTC day."""
    day_expr = f"{utc_day('written_at')} AS day"
    distinct_puts = puts.selectExpr(
        "put_id", "item_id", day_expr, "xxhash64(user_id) AS rater"
    ).distinct()
    sketch_expr = f"hll_sketch_agg(rater, {SKETCH_BITS}) AS sketch"
    return aggregate(distinct_puts, ["item_id", "day"], "count(*) AS puts", sketch_expr)


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct ``raters`` per day and across all the given days."""
    periods = sketches.selectExpr(
        "*", f"explode(array(string(day), '{ALL_DAYS}')) AS period"
    )
    raters_expr = "hll_sketch_estimate(hll_union_agg(sketch)) AS raters"
    return aggregate(periods, ["item_id", "period"], "sum(puts) AS puts", raters_expr)


def similar_pairs(
    ratings: DataFrame,
    catalogue: Catalogue,
    threshold: float = 0.25,
    epsilon: float = 1 / 72,
) -> DataFrame:
    """Return item pairs whose estimated cosine similarity over positive ratings is at least ``threshold``.

    Uses DIMSUM sampling (Zadeh and Carlsson, 2013). After item vectors are L2-normalized, entries
    below ``epsilon`` are stochastically rounded to ``epsilon`` or 0, which keeps products unbiased
    with a standard error of about ``epsilon``. Only sampled entries are shuffled: for an item with
    n raters, at most sqrt(n) / ``epsilon`` in expectation.
    """
    cells = catalogue.locate(ratings).filter("item IS NOT NULL AND rating > 0")
    norms = aggregate(
        cells, ["item"], "greatest(sqrt(sum(rating * rating)), max(rating)) AS length"
    )
    uniform_hash = (
        f"{hash_bucket(_SAMPLING_BUCKETS, 'user_id', 'item_id')} / {_SAMPLING_BUCKETS}"
    )
    sampled_cells = catalogue.join_by_item(cells, norms).filter(
        f"{uniform_hash} * {double(epsilon)} < rating / length"
    )
    sampled_matrix = RatingMatrix.pack(
        sampled_cells, catalogue, value=f"greatest(rating / length, {double(epsilon)})"
    )
    pairs = sampled_matrix.cross_products(dot=DOT).filter(
        f"i < j AND dot >= {double(threshold)}"
    )
    return catalogue.label_pairs(pairs.selectExpr("i", "j", "least(dot, 1D) AS cosine"))
