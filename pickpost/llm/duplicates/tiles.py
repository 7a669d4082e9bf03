"""Exact verification of LSH candidates without materializing a row per candidate pair.

Likely duplicates are grouped into blocks of bounded size. Each tile covers a pair of blocks and
receives only the texts that need comparing there. A task compares their full shingle sets and
returns only the edges needed to preserve the connected components it finds.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.limits import Limit
from pickpost.llm.arrays.ragged import SLICE_BYTES, Ragged, slice_by_size
from pickpost.llm.duplicates.signatures import Similarity
from pickpost.operators.components import label_graph
from pickpost.operators.joins import balanced_join, lookup

# Target number of texts per block. A long text counts once per SHINGLES_PER_TEXT shingles.
BLOCK_TEXTS = Limit("spark.pickpost.blockTexts", 512)
SHINGLES_PER_TEXT = 1024

# Maximum number of shingle columns per matrix multiplication.
PRODUCT_COLUMNS = 2048


def assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``block`` by hash-partitioning the nodes that share an ``anchor``."""
    weight_expr = f"sum(greatest(1, n_shingles / {SHINGLES_PER_TEXT}))"
    block_counts = aggregate(
        nodes,
        ["anchor"],
        f"ceil({weight_expr} / {BLOCK_TEXTS.of(nodes.sparkSession)}) AS parts",
    )
    block_expr = "xxhash64(anchor, pmod(xxhash64(node), parts)) AS block"
    return lookup(nodes, block_counts, ["anchor"]).selectExpr(
        "* EXCEPT (anchor, parts)", block_expr
    )


def assign_leader_comparisons(members: DataFrame) -> DataFrame:
    """Assign tiles so each ``bucket`` member is compared with its own block and the bucket's leaders (``leads``)."""

    def assign_tiles(sources: DataFrame, targets: DataFrame) -> DataFrame:
        target_blocks = targets.selectExpr("bucket", "block AS other").distinct()
        pairs = balanced_join(
            sources.select("bucket", "node", "block"), target_blocks, ["bucket"]
        )
        return pairs.selectExpr("node", "block", "array(block, other) AS blocks")

    leaders = members.filter("leads")
    return assign_tiles(members, leaders).union(assign_tiles(leaders, members))


def verified_links(
    trips: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all similar pairs within the tiles.

    Each row of ``trips`` assigns a ``node`` to the tiles that pair its ``block`` with each of ``blocks``.
    """
    assignments = aggregate(
        trips, ["node"], "min(block) AS block", "flatten(collect_set(blocks)) AS blocks"
    )
    replicated = (
        texts.select("node", "text")
        .join(assignments, "node")
        .selectExpr("node", "text", "block", "explode(array_distinct(blocks)) AS other")
    )
    tiles = aggregate(
        replicated.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        ),
        ["low", "high"],
        "collect_list(struct(node, text)) AS members",
        "sum(octet_length(text)) AS bytes",
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_slice in slice_by_size(batch["bytes"].to_numpy(), SLICE_BYTES):
                yield from _find_spanning_edges(
                    batch["members"][tile_slice], similarity
                ).to_batches()

    return tiles.mapInArrow(verify_tiles, "a bigint, b bigint").filter("a != b")


def _find_spanning_edges(tiles: pa.ListArray, similarity: Similarity) -> pa.Table:
    members, pairs = tiles.flatten(), []
    nodes = members.field("node").to_numpy()
    shingle_sets = similarity.shingle_sets(members.field("text"))
    for start, end in pairwise(
        np.cumulative_sum(tiles.value_lengths().to_numpy(), include_initial=True)
    ):
        tile = shingle_sets.rows(start, end)
        intersection_sizes = _count_shared_shingles(tile)
        union_sizes = tile.lengths[:, None] + tile.lengths - intersection_sizes
        pairs.append(
            start
            + np.argwhere(
                np.triu(100 * intersection_sizes >= similarity.percent * union_sizes, 1)
            )
        )
    labels = label_graph(pa.table(list(nodes[np.concatenate(pairs).T]), ["a", "b"]))
    return pa.table({"a": labels["component"], "b": labels["node"]})


def _count_shared_shingles(shingle_sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    col_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    row_indices = shingle_sets.owners[is_shared]
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_columns = np.count_nonzero(doc_freqs > 1)
    for start in range(0, num_columns, PRODUCT_COLUMNS):
        in_chunk = (col_indices >= start) & (col_indices < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(shingle_sets), min(PRODUCT_COLUMNS, num_columns - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
