"""Lossless prefix filtering for buckets that are too large for all-pairs comparison.

With shingles sorted by ascending frequency, the first shingle that two similar sets share must be
followed by enough of each set to reach the threshold (Xiao, Wang, Lin and Yu, 2008). Texts are
therefore compared only if they share one of their rarest shingles and are not yet connected.
Boilerplate that only inflates a bucket, and duplicates already in one component, need no comparisons.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.llm.arrays.ragged import split_text_batches
from pickpost.llm.duplicates.signatures import Similarity
from pickpost.llm.duplicates.tiles import (
    assign_leader_comparisons,
    verified_links,
    assign_blocks,
)
from pickpost.operators.joins import lookup
from pickpost.storage.scratch import materialize

HAS_MULTIPLE_COMPONENTS = "min(component) != max(component) AS mixed"


def find_remaining_edges(
    oversized_buckets: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return edges connecting all similar pairs that share an oversized bucket but not yet a component."""
    members = oversized_buckets.select("bucket", "node").join(
        components.select("node", "component"), "node"
    )
    mixed_buckets = aggregate(members, ["bucket"], HAS_MULTIPLE_COMPONENTS).filter(
        "mixed"
    )
    nodes = aggregate(
        lookup(members, mixed_buckets, ["bucket"]),
        ["node"],
        "min(component) AS component",
    )
    shingles = materialize(
        _explode_shingles(texts.select("node", "text").join(nodes, "node"), similarity)
    )
    members = materialize(_prefix_filter_shingles(shingles, similarity.percent))

    sizes = aggregate(
        members, ["bucket", "component"], "count(*) AS size", "min(node) AS first"
    )
    largest_expr = "max_by(component, (size, component)) AS largest"
    buckets = aggregate(
        sizes, ["bucket"], HAS_MULTIPLE_COMPONENTS, largest_expr, "min(first) AS first"
    ).filter("mixed")
    nodes = aggregate(
        lookup(members, buckets, ["bucket"]),
        ["node", "n_shingles"],
        "min((component = largest, first)) AS anchor",
        "collect_list(struct(bucket, component != largest AS leads)) AS roles",
    )
    members = materialize(
        assign_blocks(nodes).selectExpr("node", "block", "inline(roles)")
    )
    return verified_links(assign_leader_comparisons(members), texts, similarity)


def _explode_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per node and shingle, using the shingle as the ``bucket``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            nodes = batch.select(["node", "component"]).append_column(
                "n_shingles", pa.array(shingle_sets.lengths)
            )
            yield nodes.take(shingle_sets.owners).append_column(
                "bucket", pa.array(shingle_sets.values)
            )

    return texts.mapInArrow(
        explode_batches,
        "node bigint, component bigint, n_shingles bigint, bucket bigint",
    )


def _prefix_filter_shingles(shingles: DataFrame, percent: int) -> DataFrame:
    """Keep the shingles that could be the first one a node shares with a similar node in another component."""
    counts = aggregate(
        shingles, ["bucket"], "count(*) AS holders", HAS_MULTIPLE_COMPONENTS
    ).filter("mixed")
    max_overlap_expr = "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket DESC)) AS overlap"
    ranked = lookup(shingles, counts, ["bucket"]).selectExpr(
        *shingles.columns, max_overlap_expr
    )
    prefixes = materialize(ranked.filter(f"100 * overlap >= {percent} * n_shingles"))
    min_sizes = aggregate(prefixes, ["bucket"], "min(n_shingles) AS smallest")
    can_reach_threshold = (
        f"{100 + percent} * overlap >= {percent} * (n_shingles + smallest)"
    )
    return (
        lookup(prefixes, min_sizes, ["bucket"])
        .filter(can_reach_threshold)
        .select(*shingles.columns)
    )
