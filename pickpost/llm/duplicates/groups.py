"""Grouping and deduplication of near-duplicate documents."""

from functools import partial

from pyspark.sql import DataFrame

from pickpost.functions.expressions import collect_sorted_list
from pickpost.functions.frames import aggregate, union_all
from pickpost.limits import Limit
from pickpost.llm.corpus import (
    join_results_by_row_key,
    pack_keyed_rows,
    select_keyed_texts,
    exclude_by_row_key,
)
from pickpost.llm.duplicates.crowds import find_remaining_edges
from pickpost.llm.duplicates.signatures import Similarity, compute_signatures
from pickpost.llm.duplicates.tiles import (
    assign_leader_comparisons,
    verified_links,
    assign_blocks,
)
from pickpost.operators.components import connected_components
from pickpost.operators.joins import lookup
from pickpost.operators.ranking import top_n
from pickpost.storage.scratch import materialize

# Maximum blocks per bucket for all-pairs comparison. Larger buckets use prefix filtering on rare shingles.
BUCKET_BLOCKS = Limit("spark.pickpost.bucketBlocks", 16)

# The graph is contracted across the cluster to this many edges, then finished in a single task.
EDGES_PER_TASK = Limit("spark.pickpost.taskLinks", 1_000_000)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, and a row is kept if that
    is its own id. Null or blank texts have no shingles and no edges. Null ids sort last.
    Identical rows get the same result, so they may all be kept.
    """
    return _assign_canonical_keys(docs, similarity).selectExpr(
        "row_key.doc_id AS doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id, even if the input has identical rows.

    Rows with null or blank text belong to no group and are always kept.
    """
    rows = _assign_canonical_keys(docs, similarity).filter("n_shingles > 0")
    key_flags = aggregate(
        rows,
        ["row_key"],
        "count(*) > 1 AS repeated",
        "bool_or(row_key = keeper) AS kept",
    )
    duplicate_keys = materialize(key_flags.filter("repeated OR NOT kept"))
    canonical_copies = join_results_by_row_key(
        pack_keyed_rows(docs), materialize(duplicate_keys.filter("kept"))
    )
    deduplicated = top_n(canonical_copies, ["row_key"], ["to_json(row)"], 1).select(
        "row.*"
    )
    return exclude_by_row_key(docs, duplicate_keys).union(deduplicated)


def _assign_canonical_keys(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``row_key`` with its ``n_shingles`` and its group's canonical key (``keeper``).

    Rows with identical shingle sets are first collapsed into one node, however many there are.
    """
    signatures = materialize(compute_signatures(docs, similarity))
    distinct_signatures = aggregate(
        signatures.filter("n_shingles > 0"),
        ["fingerprint", "n_shingles"],
        f"{_min_row_key('row_key')} AS row_key",
        "count(*) AS copies",
        "any_value(buckets) AS buckets",
    )
    nodes = materialize(
        distinct_signatures.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    labelled = nodes.drop("buckets").join(
        _find_duplicate_components(docs, nodes, similarity), "node", "left"
    )
    duplicate_nodes = materialize(
        labelled.filter("copies > 1 OR size > 1").selectExpr(
            "fingerprint", "row_key", "coalesce(component, node) AS component"
        )
    )
    canonical_keys = aggregate(
        duplicate_nodes, ["component"], f"{_min_row_key('row_key')} AS keeper"
    )
    canonical_keys = lookup(duplicate_nodes, canonical_keys, ["component"]).select(
        "fingerprint", "keeper"
    )
    return lookup(
        signatures.drop("buckets"), canonical_keys, ["fingerprint"], "left"
    ).selectExpr("row_key", "n_shingles", "coalesce(keeper, row_key) AS keeper")


def _min_row_key(row_key: str) -> str:
    return f"min_by({row_key}, ({row_key}.doc_id IS NULL, {row_key}))"


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` and its ``size`` for each node that shares a bucket with another.

    All pairs in a bucket are compared unless the bucket is oversized. In that case its largest block
    is first compared with all the others, which connects most of a large duplicate cluster, and
    prefix filtering finds the remaining edges.
    """
    texts = _find_candidates(docs, nodes)
    max_blocks = BUCKET_BLOCKS.of(docs.sparkSession)
    find_components = partial(
        connected_components,
        texts.select("node"),
        task_links=EDGES_PER_TASK.of(docs.sparkSession),
    )
    members = texts.selectExpr("node", "block", "explode(buckets) AS bucket")
    block_sizes = aggregate(members, ["bucket", "block"], "count(*) AS size")
    largest_blocks = top_n(
        block_sizes, ["bucket"], ["size DESC", "block"], max_blocks + 1
    )
    blocks = aggregate(
        largest_blocks,
        ["bucket"],
        f"{collect_sorted_list('block', by='rank')} AS blocks",
    )
    members = materialize(lookup(members, blocks, ["bucket"]))
    oversized_buckets = members.filter(f"size(blocks) > {max_blocks}").selectExpr(
        "*", "block = blocks[0] AS leads"
    )
    if oversized_buckets.isEmpty():
        return find_components(verified_links(members, texts, similarity))
    comparisons = union_all(
        members.filter(f"size(blocks) <= {max_blocks}"),
        assign_leader_comparisons(oversized_buckets),
    )
    initial_components = materialize(
        find_components(verified_links(comparisons, texts, similarity))
    )
    remaining_edges = find_remaining_edges(
        oversized_buckets, initial_components, texts, similarity
    )
    return find_components(
        initial_components.selectExpr("component AS a", "node AS b").union(
            remaining_edges
        )
    )


def _find_candidates(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with its shared ``buckets``, ``block`` and ``text``."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    buckets = aggregate(
        members, ["bucket"], "min(node) AS anchor", "count(*) AS size"
    ).filter("size > 1")
    shared_members = lookup(members, buckets, ["bucket"])
    node_buckets = aggregate(
        shared_members,
        ["node"],
        "min(anchor) AS anchor",
        "collect_list(bucket) AS buckets",
    )
    candidates = materialize(
        node_buckets.join(nodes.select("node", "row_key", "n_shingles"), "node")
    )
    candidate_docs = join_results_by_row_key(
        select_keyed_texts(docs), candidates.select("row_key", "node")
    )
    texts = aggregate(candidate_docs, ["node"], "any_value(text) AS text")
    return materialize(texts.join(assign_blocks(candidates.drop("row_key")), "node"))
