"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

A routing tree built from a sample (``atlas``) partitions the space into regions, and each region is
hash-partitioned into shards according to its size. A query searches its own region first, then only the
regions that the triangle inequality cannot prune. Each pair of query block and shard is searched
independently, and Spark merges the top-k results. Identical vectors are deduplicated to one tree entry.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pickpost.functions.expressions import (
    hash_bucket,
    double,
    explode_buckets,
    is_finite,
)
from pickpost.functions.frames import aggregate
from pickpost.limits import Limit
from pickpost.llm.arrays.vantage import (
    LEAF_ROWS,
    DISTANCE_TOLERANCE,
    Points,
    TreeSearch,
    build_tree,
    find_leaves_within_radius,
)
from pickpost.operators.joins import lookup
from pickpost.operators.ranking import top_n
from pickpost.operators.sizing import shuffle_partitions
from pickpost.storage.scratch import materialize

# Target number of vector components (rows x dimensions) per shard and per query block.
SHARD_CELLS = Limit("spark.pickpost.vectorShardCells", 1 << 20)

REGION_KEYS = ("width", "region")
NEAREST_FIRST = ("score DESC", "vec_id")

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NO_MIN_SCORE = double("-inf")


@dataclass(frozen=True)
class VantageIndex:
    """A vantage-point tree index stored as three plain tables that can be saved and reloaded.

    ``rows`` holds each distinct vector under its smallest id, and ``copies`` lists all ids of duplicated vectors.
    """

    rows: DataFrame
    copies: DataFrame
    atlas: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame, sample_cells: int = 1 << 22) -> "VantageIndex":
        """Index rows of ``vec_id, embedding``. The routing tree holds at most ``sample_cells`` components.

        Rows are skipped if the id or vector is null, or if the vector is zero or has a null or
        non-finite component. Duplicate ids keep only their lexicographically smallest vector.
        """
        valid_vectors = _select_valid_vectors(vectors)
        grouped = aggregate(
            valid_vectors,
            ["width", "embedding"],
            "min(vec_id) AS vec_id",
            "count(*) AS size",
        )
        grouped = materialize(grouped)
        original_ids = valid_vectors.selectExpr("embedding", "vec_id AS copy_id")
        duplicates = lookup(
            original_ids, grouped.filter("size > 1"), ["embedding"]
        ).select("vec_id", "copy_id")
        distinct_vectors = grouped.drop("size")
        routing_tree = _build_trees(
            _sample_vectors(distinct_vectors, sample_cells), "width"
        )
        shards = _dealt(
            _assign_regions(distinct_vectors, routing_tree, reach="0D"), "shard"
        )
        return cls(
            _build_trees(shards, *REGION_KEYS, "shard"),
            materialize(duplicates),
            routing_tree,
        )

    def search(self, queries: DataFrame, count: int, factor: float = 2.0) -> DataFrame:
        """Return each query's nearest neighbours, excluding its own id, as ``query_id, rank, vec_id, score``.

        Queries follow the same schema and validation as indexed rows, and are compared only with vectors
        of the same dimension. The score is the cosine similarity in double precision, and ties go to the
        smaller id. A region or subtree is pruned unless it could hold a vector ``factor`` times closer than
        the current k-th neighbour. Returned distances are therefore within that factor of the true ones,
        and a factor of 1 makes the search exact.
        """
        if count < 1 or factor < 1:
            raise ValueError("count and factor must be at least 1")
        count_with_self = count + 1
        routed_queries = _assign_regions(
            _select_valid_vectors(queries), self.atlas, reach="0D"
        )
        local_matches = materialize(
            self._nearest(
                routed_queries.selectExpr("*", f"{_NO_MIN_SCORE} AS floor"),
                count_with_self,
                factor,
            )
        )
        cross_region_matches = self._nearest(
            self._onward(
                routed_queries,
                local_matches.filter(f"rank = {count_with_self}"),
                factor,
            ),
            count_with_self,
            factor,
        )

        duplicates = top_n(self.copies, ["vec_id"], ["copy_id"], count_with_self).drop(
            "rank"
        )
        candidates = lookup(
            local_matches.union(cross_region_matches), duplicates, ["vec_id"], "left"
        )
        candidates = candidates.selectExpr(
            "query_id", "coalesce(copy_id, vec_id) AS vec_id", "score"
        )
        nearest = top_n(
            candidates.filter("vec_id != query_id"), ["query_id"], NEAREST_FIRST, count
        )
        return nearest.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")

    def _onward(
        self, routed_queries: DataFrame, kth_matches: DataFrame, factor: float
    ) -> DataFrame:
        """Route each query to every other ``region`` that may beat ``floor``, the k-th score in its own region."""
        kth_scores = kth_matches.selectExpr("query_id AS vec_id", "score")
        bounded_queries = routed_queries.join(kth_scores, "vec_id", "left").selectExpr(
            "vec_id",
            "embedding",
            "width",
            "region AS home",
            f"coalesce(score, {_NO_MIN_SCORE}) AS floor",
        )
        radius_expr = f"sqrt(greatest(2 - 2 * floor, 0)) / {double(factor)} + {double(DISTANCE_TOLERANCE)}"
        return (
            _assign_regions(bounded_queries, self.atlas, radius_expr)
            .filter("region != home")
            .drop("home")
        )

    def _nearest(
        self, routed_queries: DataFrame, count: int, factor: float
    ) -> DataFrame:
        """Find each query's nearest distinct vectors across all shards of its assigned regions."""

        def search_shard(query_block: pa.Table, tree: pa.Table) -> pa.Table:
            if not (len(query_block) and len(tree)):
                return _RESULT_SCHEMA.empty_table()
            tree = tree.sort_by("place")
            min_scores = query_block["floor"].to_numpy()
            search = TreeSearch(
                _to_points(tree),
                tree["radius"].to_numpy(),
                _to_points(query_block),
                count,
                min_scores,
            )
            search.run(factor)
            is_match = search.scores > -np.inf
            query_ids = query_block["vec_id"].to_numpy().repeat(is_match.sum(axis=1))
            return pa.table(
                [query_ids, search.ids[is_match], search.scores[is_match]],
                schema=_RESULT_SCHEMA,
            )

        blocks = _dealt(routed_queries, "block")
        tiles = _replicate_into_tiles(blocks, self.rows, "shard").cogroup(
            _replicate_into_tiles(self.rows, blocks, "block")
        )
        candidates = tiles.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        return top_n(candidates, ["query_id"], NEAREST_FIRST, count)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id, with its dimension as ``width``."""
    typed_rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    all_finite = f"forall(embedding, value -> coalesce({is_finite('value')}, false))"
    valid_rows = typed_rows.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value != 0)"
    )
    deduplicated = aggregate(valid_rows, ["vec_id"], "min(embedding) AS embedding")
    return materialize(deduplicated.selectExpr("*", "size(embedding) AS width"))


def _sample_vectors(rows: DataFrame, cells: int) -> DataFrame:
    """Hash-sample vectors of the most common width, targeting one leaf per shard, up to ``cells`` components."""
    width_counts = aggregate(rows, ["width"], "count(*) AS total")
    width, total = width_counts.orderBy(F.desc("total"), "width").first() or (1, 1)
    sample_size = min(
        LEAF_ROWS * total * width // SHARD_CELLS.of(rows.sparkSession), cells // width
    )
    sampled = rows.filter(
        f"width = {width} AND pmod(xxhash64(vec_id, width), {total}) < {sample_size}"
    )
    return sampled.orderBy("vec_id").limit(sample_size)


def _build_trees(rows: DataFrame, *keys: str) -> DataFrame:
    """Build one tree per group, adding each row's position in the tree (``place``) and node ``radius``."""
    schema = rows.selectExpr(
        "*", "bigint(NULL) AS place", "double(NULL) AS radius"
    ).schema
    return materialize(rows.groupBy(*keys).applyInArrow(_build_shard_tree, schema))


def _assign_regions(rows: DataFrame, routing_tree: DataFrame, reach: str) -> DataFrame:
    """Emit each row once per ``region`` within the radius given by the SQL expression ``reach``.

    Each width not covered by the routing tree forms a single region.
    """
    tree = routing_tree.toArrow().sort_by("place")
    assigned = rows.selectExpr("*", "array(0) AS regions")
    if len(tree) > LEAF_ROWS:
        unit_vectors = _to_points(tree).units
        radii = tree["radius"].to_numpy()

        def find_regions(
            ids: pa.Array, embeddings: pa.Array, search_radii: pa.Array
        ) -> pa.Array:
            points = _to_points(pa.table({"vec_id": ids, "embedding": embeddings}))
            return find_leaves_within_radius(
                unit_vectors, radii, points.units, search_radii.to_numpy()
            ).to_lists()

        has_tree_width = F.col("width") == unit_vectors.shape[1]
        regions = F.arrow_udf(find_regions, "array<int>")(
            "vec_id", "embedding", F.expr(reach)
        )
        assigned = materialize(
            assigned.filter(~has_tree_width).union(
                rows.filter(has_tree_width).select("*", regions)
            )
        )
    return assigned.selectExpr(*rows.columns, "explode(regions) AS region")


def _dealt(rows: DataFrame, part: str) -> DataFrame:
    """Hash-partition each region, adding its partition count and a partition id column named by ``part``."""
    count_expr = (
        f"int(ceil(count(*) * width / {SHARD_CELLS.of(rows.sparkSession)})) AS {part}s"
    )
    with_counts = lookup(
        rows, materialize(aggregate(rows, REGION_KEYS, count_expr)), REGION_KEYS
    )
    return with_counts.selectExpr("*", f"{hash_bucket(f'{part}s', 'vec_id')} AS {part}")


def _replicate_into_tiles(rows: DataFrame, other: DataFrame, part: str) -> GroupedData:
    """Replicate rows to every partition of ``other`` in their region and group them by (shard, block) tile."""
    partition_counts = materialize(other.select(*REGION_KEYS, f"{part}s").distinct())
    replicated = lookup(rows, partition_counts, REGION_KEYS).selectExpr(
        "*", f"{explode_buckets(f'{part}s')} AS {part}"
    )
    tile_keys = [*REGION_KEYS, "shard", "block"]
    repartitioned = replicated.drop("shards", "blocks").repartition(
        shuffle_partitions(rows.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys)


def _to_points(rows: pa.Table) -> Points:
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return Points.of(rows["vec_id"].to_numpy(), vectors)


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    order, radii = build_tree(_to_points(shard).units)
    tree = shard.take(order).append_column("place", pa.array(np.arange(len(shard))))
    return tree.append_column("radius", pa.array(radii))
