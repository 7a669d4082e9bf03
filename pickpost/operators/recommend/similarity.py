"""Item-item similarity: Pearson correlation over all users, and related measures."""

import numpy as np
from pyspark.sql import DataFrame

from pickpost.concurrency import alongside
from pickpost.functions.blocks import rated_indicator
from pickpost.functions.expressions import double, is_finite, score_key
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import balanced_join, hot_key_filter, lookup
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import (
    CO_RATERS,
    DOT,
    Factors,
    RatingMatrix,
    gram_measure,
)
from pickpost.operators.ranking import with_running_total, top_n
from pickpost.sources.catalogue import Catalogue, with_item_values
from pickpost.storage.scratch import materialize

# A centred sum of squares below this fraction of the raw sum of squares has lost too much precision.
MIN_RELATIVE_SPREAD = 1e-3

# Binary exponent beyond which an item's ratings are rescaled, so their squares do not overflow or underflow.
MAX_SAFE_EXPONENT = 200

# Number of cells of a full matrix generated per task.
CELLS_PER_TASK = 1 << 22


def correlation(
    matrix: RatingMatrix, undefined: float = 0.0, for_positive: bool = False
) -> ItemMatrix:
    """Compute the Pearson correlation of all item pairs, with users as observations and missing ratings as 0.

    The zeros contribute nothing to the sums and matter only through the user count. Items rated
    by every user have the common offset of their ratings subtracted first.

    The diagonal is 1. A constant item's other correlations are set to ``undefined``: MLlib returns
    NaN there, so a single unrated item would turn every score into NaN. With ``for_positive``,
    pairs without co-raters are omitted if none of them can have a positive correlation.
    """
    matrix = _rescale_extreme_ratings(matrix)
    moments = matrix.moments
    offsets = moments.common_offset * (moments.raters == moments.users)
    measure = (
        gram_measure(lambda items, block: block - offsets[items])
        if offsets.any()
        else DOT
    )
    partial_dots = matrix.partial_cross_products(dot=measure)
    totals = moments.total - offsets * moments.users
    return correlation_from_sums(
        partial_dots, totals, moments.scale, moments.users, undefined, for_positive
    )


def correlation_from_sums(
    partial_dots: DataFrame,
    totals: np.ndarray,
    scale: np.ndarray,
    num_users: int,
    undefined: float = 0.0,
    for_positive: bool = False,
) -> ItemMatrix:
    """Build the correlation matrix from item totals, scales and partial ``dot`` products for ``i <= j``."""
    size = len(totals)
    items = partial_dots.sparkSession.range(0, size, 1, size**2 // CELLS_PER_TASK + 1)
    zeros = items.selectExpr(
        "int(id) AS i", f"explode(sequence(int(id), {size - 1})) AS j", "0D AS dot"
    )
    all_same_sign = (totals >= 0).all() or (totals <= 0).all()
    dot_terms = (
        partial_dots
        if for_positive and all_same_sign
        else partial_dots.unionByName(zeros)
    )
    pairs = aggregate(dot_terms, ["i", "j"], "sum(dot) AS dot")
    corr_expr = _clip_correlation(
        f"(dot - total_i * total_j / {max(num_users, 1)}) * scale_i * scale_j"
    )
    value_expr = f"CASE WHEN i = j THEN 1 WHEN scale_i = 0 OR scale_j = 0 THEN {double(undefined)} ELSE {corr_expr} END"
    cells = _with_item_pair_values(pairs, total=totals, scale=scale)
    return ItemMatrix.symmetric(
        cells.selectExpr("i", "j", f"{value_expr} AS value"), size
    )


def correlation_table(model: ItemMatrix, catalogue: Catalogue) -> DataFrame:
    """Convert a model to rows of ``item_i``, ``item_j`` and ``corr``."""
    return catalogue.label_pairs(model.cells.toDF("i", "j", "corr"))


def model_from_table(pairs: DataFrame, catalogue: Catalogue) -> ItemMatrix:
    """Rebuild a model from :func:`correlation_table` output. Raise ``ValueError`` on a catalogue mismatch."""
    cells = catalogue.locate(catalogue.locate(pairs, "item_i", "i"), "item_j", "j")
    valid_count_expr = f"count(DISTINCT i, if({is_finite('corr')}, j, NULL))"
    row_count, valid_count = cells.selectExpr("count(*)", valid_count_expr).first()
    if not row_count == valid_count == catalogue.size**2:
        raise ValueError(
            f"the matrix does not match the item list: {catalogue.size} items need"
            f" {catalogue.size**2} finite values, but its {row_count} rows give {valid_count} of them"
        )
    return ItemMatrix(cells.withColumnRenamed("corr", "value"), catalogue.size)


def rank_correlation(ratings: DataFrame, catalogue: Catalogue) -> ItemMatrix:
    """Compute Spearman correlation: Pearson over per-item ranks of all users, with average ranks for ties.

    Ranks are computed over each item's distinct ratings and shifted so that a rating of 0 has rank 0.
    That keeps missing ratings at 0, so the matrix stays sparse.
    """
    cells = catalogue.locate(ratings)
    nonzero_ratings = cells.filter("item IS NOT NULL AND rating != 0")
    with alongside(
        ratings.sparkSession, ratings.select("user_id").distinct().count
    ) as (num_users_future,):
        counts = materialize(
            aggregate(nonzero_ratings, ["item", "rating"], "count(*) AS ties")
        )
    zero_count_expr = f"{num_users_future.result()} - sum(ties) AS zeros"
    item_stats = aggregate(
        counts, ["item"], "sum(if(rating < 0, ties, 0)) AS negatives", zero_count_expr
    )
    cumulative = with_running_total(
        counts,
        ["item"],
        ["rating"],
        "ties",
        "reached",
        hot_key_filter(counts, ["item"]),
    )
    ranks = catalogue.join_by_item(cumulative, item_stats).selectExpr(
        "item",
        "rating",
        "reached - ties / 2 - negatives + sign(rating) * zeros / 2 AS rank",
    )
    ranked = lookup(cells, ranks, ["item", "rating"], "left")
    return correlation(RatingMatrix.pack(ranked, catalogue, value="rank").stored())


def product_sums(matrix: RatingMatrix) -> DataFrame:
    """Return the non-zero dot products of item rating vectors, for both orders of each pair."""
    gram = ItemMatrix.symmetric(matrix.cross_products(value=DOT), matrix.width)
    return matrix.catalogue.label_pairs(
        gram.cells.filter("value != 0").toDF("i", "j", "dot")
    )


def cooccurrence(matrix: RatingMatrix) -> DataFrame:
    """Compute the co-rater count, dot product, cosine and Jaccard similarity of co-rated item pairs."""
    pairs = matrix.cross_products(shared=CO_RATERS, dot=DOT).filter("i < j")
    item_stats = materialize(
        aggregate(matrix.cells(), ["item"], "count(*)", "sqrt(sum(value * value))")
    )
    for side in "ij":
        pairs = matrix.catalogue.join_by_item(
            pairs, item_stats.toDF(side, f"raters_{side}", f"length_{side}"), side
        )
    measures = pairs.selectExpr(
        "i",
        "j",
        "bigint(shared) AS co_raters",
        "dot",
        "try_divide(dot, length_i * length_j) AS cosine",
        "shared / (raters_i + raters_j - shared) AS jaccard",
    )
    return matrix.catalogue.label_pairs(measures)


def corater_correlation(matrix: RatingMatrix) -> DataFrame:
    """Compute Pearson correlation over co-raters only, for item pairs with at least two of them.

    The result is null if either item's ratings are constant among the co-raters. Power sums are used
    where they are exact or precise enough; the remaining pairs are recomputed from rescaled ratings.
    """

    def make_power_measure(left: int, right: int) -> Factors:
        return lambda _, block: tuple(
            block ** power if power else rated_indicator(block)
            for power in (left, right)
        )

    quarter_multiples = gram_measure(
        lambda _, ratings: rated_indicator(ratings) * (ratings % 0.25 == 0)
    )
    sums = matrix.cross_products(
        n=CO_RATERS,
        x=make_power_measure(1, 0),
        y=make_power_measure(0, 1),
        xx=make_power_measure(2, 0),
        yy=make_power_measure(0, 2),
        xy=DOT,
        even=quarter_multiples,
    )
    is_exact = f"even = n AND n * greatest(xx, yy) < {2**49}"
    is_well_conditioned = " AND ".join(
        f"spread_{side} BETWEEN greatest({MIN_RELATIVE_SPREAD} * n * {side}{side}, 1e-150) AND 1e150"
        for side in "xy"
    )
    pair_stats = sums.filter("i < j AND n >= 2").selectExpr(
        "*", "n * xx - x * x AS spread_x", "n * yy - y * y AS spread_y"
    )
    pair_stats = materialize(
        pair_stats.selectExpr("*", f"{is_exact} OR {is_well_conditioned} AS settled")
    )
    pairs = pair_stats.filter("settled").selectExpr(
        "i",
        "j",
        "bigint(n) AS co_raters",
        "try_divide(n * xy - x * y, sqrt(spread_x * spread_y)) AS corr",
    )
    if not (
        unstable_pairs := pair_stats.filter("NOT settled").select("i", "j")
    ).isEmpty():
        pairs = pairs.union(_centred_correlation(unstable_pairs, matrix.cells()))
    corr_expr = f"if(corr IS NULL, NULL, round({_clip_correlation('corr')}, 9)) AS corr"
    return matrix.catalogue.label_pairs(
        pairs.selectExpr("i", "j", "co_raters", corr_expr)
    )


def top_neighbours(model: ItemMatrix, count: int) -> DataFrame:
    """Rank the top ``count`` other items ``j`` with a positive ``value`` for each item ``i``."""
    positive_pairs = model.cells.filter(f"i != j AND {score_key('value')} > 0")
    return top_n(positive_pairs, ["i"], [f"{score_key('value')} DESC", "j"], count)


def drift(
    old: ItemMatrix, new: ItemMatrix, catalogue: Catalogue, count: int = 20
) -> DataFrame:
    """Measure how much each item's correlations with other items changed between two models.

    ``kept_neighbours`` counts the item's new ``neighbours`` that were also neighbours in the old model.
    """

    def is_neighbour(column: str) -> str:
        rank_expr = (
            f"row_number() OVER (PARTITION BY i ORDER BY {score_key(column)} DESC, j)"
        )
        return f"{score_key(column)} > 0 AND {rank_expr} <= {count} AS is_{column}"

    pairs = old.cells.toDF("i", "j", "old").join(
        new.cells.toDF("i", "j", "new").hint("merge"), ["i", "j"]
    )
    changes = aggregate(
        pairs.filter("i != j").selectExpr(
            "*", is_neighbour("old"), is_neighbour("new")
        ),
        ["i"],
        "avg(abs(new - old)) AS mean_change",
        "max(abs(new - old)) AS max_change",
        "count_if(is_new) AS neighbours",
        "count_if(is_new AND is_old) AS kept_neighbours",
    )
    return catalogue.label(changes, i="item_id")


def _clip_correlation(expr: str) -> str:
    """Clip to [-1, 1] to guard against rounding error, and normalize -0 to 0."""
    return f"greatest(least({expr}, 1D), -1D) + 0D"


def _with_item_pair_values(pairs: DataFrame, **item_values: np.ndarray) -> DataFrame:
    """Add ``<name>_i`` and ``<name>_j`` columns from arrays indexed by item."""
    for side in "ij":
        pairs = with_item_values(
            pairs,
            side,
            **{f"{name}_{side}": values for name, values in item_values.items()},
        )
    return pairs


def _rescale_extreme_ratings(matrix: RatingMatrix) -> RatingMatrix:
    """Rescale items with very large or very small ratings by a power of two. Correlations are unaffected."""
    exponents = np.frexp(np.maximum(-matrix.moments.low, matrix.moments.high))[1] - 1
    exponents[np.abs(exponents) <= MAX_SAFE_EXPONENT] = 0
    if not exponents.any():
        return matrix
    cells = with_item_values(matrix.cells(), "item", unit=np.ldexp(1.0, exponents))
    cells_with_all_users = union_all(cells, matrix.vectors.select("user_id"))
    return RatingMatrix.pack(
        cells_with_all_users, matrix.catalogue, value="value / unit"
    ).stored()


def _centred_correlation(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``co_raters`` and ``corr`` for the given pairs, min-max scaling each pair's ratings to [0, 1]."""
    left_ratings = balanced_join(cells.toDF("user_id", "i", "x"), pairs, ["i"])
    co_ratings = materialize(
        left_ratings.join(cells.toDF("user_id", "j", "y"), ["user_id", "j"])
    )
    min_max_exprs = [
        f"{agg}({side}) AS {agg}_{side}" for agg in ("min", "max") for side in "xy"
    ]
    x, y = (
        f"try_divide({side} / 2 - min_{side} / 2, max_{side} / 2 - min_{side} / 2)"
        for side in "xy"
    )
    with_bounds = lookup(
        co_ratings, aggregate(co_ratings, ["i", "j"], *min_max_exprs), ["i", "j"]
    )
    return aggregate(
        with_bounds, ["i", "j"], "count(*) AS co_raters", f"corr({x}, {y}) AS corr"
    )
