"""Association rules of bounded length: users who liked these items also liked that one.

Support is counted level by level using matrix products. FP-growth has no length limit, so a few
crawlers that like every item would make it enumerate every subset of the catalogue.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost import limits
from pickpost.functions.blocks import (
    BLOCK_CELLS,
    lists_to_matrix,
    split_row_blocks,
    to_lists,
    to_coo,
)
from pickpost.functions.expressions import hash_bucket, double
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.matrix.panels import PartitionedModel, BroadcastModel
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.sources.catalogue import with_item_values
from pickpost.storage.scratch import materialize


def association_rules(
    likes: RatingMatrix,
    max_antecedent: int = 3,
    min_support: int = 3,
    min_support_fraction: float = 0.005,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine rules with their support, confidence and lift. Every matrix entry counts as a like."""
    num_users = likes.moments.users
    like_counts = likes.moments.raters
    support_threshold = max(
        min_support, math.ceil(Fraction(str(min_support_fraction)) * num_users)
    )
    frequent_items = np.flatnonzero(like_counts >= support_threshold).astype(np.int32)

    levels = []
    singletons = pa.table(
        {
            "itemset": to_lists(frequent_items[:, None]),
            "holders": like_counts[frequent_items],
        }
    )
    itemsets = likes.spark.createDataFrame(singletons)
    for length in range(1, max_antecedent + 1):
        level = _extension_counts(likes, itemsets, length, frequent_items).filter(
            f"support >= {support_threshold}"
        )
        levels.append(materialize(level) if length < max_antecedent else level)
        ordered_extensions = levels[-1].filter("item > array_max(itemset)")
        itemsets = ordered_extensions.selectExpr(
            "array_append(itemset, item) AS itemset", "support AS holders"
        )

    rules = union_all(*levels).filter(f"support / holders >= {double(min_confidence)}")
    rules = with_item_values(rules, "item", fans=like_counts).selectExpr(
        "*", "itemset AS antecedent"
    )
    labelled_rules = likes.catalogue.label_lists(
        rules, "antecedent", ["itemset", "item"]
    )
    labelled_rules = likes.catalogue.label(labelled_rules, item="consequent")
    return labelled_rules.selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / holders AS confidence",
        f"support / holders * {num_users} / fans AS lift",
    )


def _extension_counts(
    likes: RatingMatrix, itemsets: DataFrame, length: int, frequent_items: np.ndarray
) -> DataFrame:
    """Count the ``support`` of each itemset extended by each frequent ``item`` not already in it."""
    item_to_column = np.full(likes.width, -1)
    item_to_column[frequent_items] = np.arange(len(frequent_items))

    def count_support(
        batches: Iterable[pa.RecordBatch], _: int, panel: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        itemset_columns = item_to_column[lists_to_matrix(panel["itemset"], length)]
        support = np.zeros((len(itemset_columns), len(frequent_items)), np.int64)
        for block in split_row_blocks(batches, max(support.shape), 4 * BLOCK_CELLS):
            users, items, _ = to_coo(block["entries"])
            # Infrequent items map to index -1, an extra last row that is discarded.
            is_liked = np.zeros((len(frequent_items) + 1, len(block)), bool)
            is_liked[item_to_column[items], users] = True
            has_itemset = is_liked[itemset_columns].all(axis=1).astype(np.float32)
            support += (has_itemset @ is_liked[:-1].T.astype(np.float32)).astype(
                np.int64
            )
        np.put_along_axis(support, itemset_columns, 0, axis=1)
        rows, columns = np.nonzero(support)
        extensions = panel.take(rows).append_column("item", [frequent_items[columns]])
        yield from extensions.append_column(
            "support", [support[rows, columns]]
        ).to_batches()

    itemsets_per_panel = (
        limits.PANEL_CELLS.of(likes.spark) // max(1, len(frequent_items)) + 1
    )
    head = itemsets.limit(itemsets_per_panel + 1).toArrow()
    if head.num_rows <= itemsets_per_panel:
        model = BroadcastModel(likes.spark, head)
    else:
        num_panels = itemsets.count() // itemsets_per_panel + 1
        model = PartitionedModel(
            itemsets, hash_bucket(num_panels, "itemset"), num_panels
        )
    eligible_users = likes.vectors.filter(f"size(entries) > {length}")
    partials = model.apply(
        eligible_users,
        count_support,
        "itemset array<int>, holders bigint, item int, support bigint",
    )
    return aggregate(
        partials, ["itemset", "holders", "item"], "sum(support) AS support"
    )
