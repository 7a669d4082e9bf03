"""Find related items by random walk with restart on the bipartite user-item graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.blocks import pack
from pickpost.functions.expressions import score_key
from pickpost.functions.frames import aggregate
from pickpost.operators.matrix.items import Block, ItemMatrix
from pickpost.operators.matrix.ratings import ENTRIES_TYPE, RatingMatrix, gram_measure
from pickpost.operators.ranking import top_n
from pickpost.storage.scratch import materialize

MASS_DECIMALS = 9


def related_by_random_walk(
    matrix: RatingMatrix,
    num_steps: int = 10,
    restart_prob: float = 0.15,
    count: int = 10,
) -> DataFrame:
    """Return the other items with the highest probability mass after a random walk from each item.

    Each step propagates mass from items to their raters and on to those raters' items, weighted by
    the ratings, which must be positive. Users are marginalized out in a single pass, so the cost of
    a step is independent of the user count.
    """
    transitions = _transition_matrix(matrix)
    distributions = matrix.catalogue.items.selectExpr(
        "item AS i", "array(struct(item, 1D AS value)) AS entries"
    )
    if transitions.is_split:
        for _ in range(num_steps):
            partials = _advance_walk(transitions, distributions, 1, restart_prob)
            distributions = materialize(
                aggregate(partials, ["i"], "flatten(collect_list(entries)) AS entries")
            )
    else:
        distributions = _advance_walk(
            transitions, distributions, num_steps, restart_prob
        )

    candidates = distributions.selectExpr("i", "inline(entries) AS (j, mass)").filter(
        "i != j"
    )
    ranked = top_n(
        candidates, ["i"], [f"{score_key('mass', MASS_DECIMALS)} DESC", "j"], count
    )
    return matrix.catalogue.label(
        ranked.select("i", "rank", "j", "mass"), i="item_id", j="related_item_id"
    )


def _transition_matrix(matrix: RatingMatrix) -> ItemMatrix:
    """Compute the one-step transition probability from item ``j`` to item ``i``."""
    user_normalized = gram_measure(
        lambda items, ratings: ratings / np.sqrt(ratings.sum(axis=1, keepdims=True))
    )
    edge_weights = ItemMatrix.symmetric(
        matrix.cross_products(value=user_normalized), matrix.width
    ).cells
    probabilities = edge_weights.selectExpr(
        "i", "j", "value / sum(value) OVER (PARTITION BY j) AS value"
    )
    return ItemMatrix(probabilities, matrix.width)


def _advance_walk(
    transitions: ItemMatrix,
    distributions: DataFrame,
    num_steps: int,
    restart_prob: float,
) -> DataFrame:
    """Advance the walk from each start item ``i``. Multiple steps per call require an unsplit matrix."""

    def advance(block: Block) -> pa.RecordBatch:
        restart_mass = restart_prob * (
            block.rows["i"].to_numpy()[:, None] == block.items
        )
        mass = (1 - restart_prob) * block.scores() + restart_mass
        for _ in range(num_steps - 1):
            mass = (1 - restart_prob) * (mass @ block.panel) + restart_mass
        entries = pack(
            mass > 0, item=np.broadcast_to(block.items, mass.shape), value=mass
        )
        return pa.record_batch({"i": block.rows["i"], "entries": entries})

    return transitions.apply(
        distributions,
        lambda blocks: map(advance, blocks),
        f"i int, entries {ENTRIES_TYPE}",
    )
