import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickpost.llm import neighbours, queries
from pickpost.llm.arrays.vantage import Points, TreeSearch, build_tree
from pickpost.llm.neighbours import SHARD_CELLS, VantageIndex
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_mask: np.ndarray, k: int
) -> list[tuple]:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    results = []
    for query_idx in np.flatnonzero(query_mask):
        similarities = (vectors * vectors[query_idx]).sum(axis=1) / (
            norms * norms[query_idx]
        )
        nearest = [i for i in np.lexsort((ids, -similarities)) if i != query_idx][:k]
        results += [
            (ids[query_idx], rank, ids[i], similarities[i])
            for rank, i in enumerate(nearest, 1)
        ]
    return sorted(results)


def test_factor_one_is_exact_across_shards_with_heavily_duplicated_vector(
    spark, configure
):
    configure({SHARD_CELLS: 3000})
    vectors = np.random.default_rng(0).normal(size=(3600, 4))
    vectors[::3] = vectors[0]
    ids = np.arange(len(vectors)) - 1000
    embeddings_df = create_embeddings_df(spark, zip(ids, vectors))
    index = VantageIndex.of(embeddings_df)
    neighbours_df = index.search(embeddings_df.filter("vec_id % 4 = 0"), 5, factor=1)
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        ids, vectors, ids % 4 == 0, 5
    )
    assert index.rows.count() == 2401


def test_distant_regions_are_pruned_and_oversized_regions_are_split(
    spark, configure, monkeypatch
):
    configure({SHARD_CELLS: 600})
    vectors = np.random.default_rng(0).normal(size=(6000, 3))
    ids = np.arange(6000)
    embeddings_df = create_embeddings_df(
        spark, [*zip(ids, vectors), (-10, [1.0, 0.0]), (-1, [0.0, 1.0])]
    )
    index = VantageIndex.of(embeddings_df, sample_cells=5000)
    original_fn = neighbours._dealt
    visit_counts = []
    assert index.atlas.count() * 3 <= 5000
    shards = index.rows.filter("width = 3").groupBy("region", "shard").count().collect()
    assert (
        len({shard.region for shard in shards}) == 16
        and max(shard["count"] for shard in shards) < 250
    )

    def record_visits(routed_queries_df, part):
        visit_counts.append(routed_queries_df.count())
        return original_fn(routed_queries_df, part)

    monkeypatch.setattr(neighbours, "_dealt", record_visits)
    neighbours_df = index.search(embeddings_df.filter("vec_id % 10 = 0"), 5, factor=1)
    assert collect_sorted_rows(neighbours_df) == [
        (-10, 1, -1, 0),
        *brute_force_neighbours(ids, vectors, ids % 10 == 0, 5),
    ]
    assert 601 < sum(visit_counts) < 2 * 601


def test_nearest_embeddings_query_has_high_recall(spark, larger_tables):
    embeddings = pq.read_table(f"{larger_tables}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    expected = {
        (row[0], *row[2:])
        for row in brute_force_neighbours(ids, vectors, ids % 50 == 0, 5)
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, larger_tables).drop("rank")
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_larger_factor_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(0).normal(size=(20_000, 6))
    order, radii = build_tree(Points.of(np.arange(len(vectors)), vectors).units)
    indexed_points = Points.of(order, vectors[order])
    searches = {}
    query_points = Points.of(
        np.arange(200), np.random.default_rng(1).normal(size=(200, 6))
    )
    for factor in (1, 2, 8):
        searches[factor] = TreeSearch(indexed_points, radii, query_points, 5)
        searches[factor].run(factor)
        assert (
            1 - searches[factor].scores <= factor**2 * (1 - searches[1].scores)
        ).all()
    assert (
        searches[8].compared
        < searches[2].compared
        < searches[1].compared
        < 0.2 * 200 * len(vectors)
    )
    assert (
        np.mean([np.isin(*pair) for pair in zip(searches[1].ids, searches[2].ids)])
        >= 0.9
    )


def test_invalid_vectors_are_ignored_and_results_are_not_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    rows += [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (3, [-2.0, 0.0]),
        (3, [5.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    actual = collect_sorted_rows(
        VantageIndex.of(embeddings_df).search(embeddings_df, 5)
    )
    assert actual == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]


@pytest.mark.parametrize("indexed, asked", [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_tables(spark, indexed, asked):
    assert (
        VantageIndex.of(create_embeddings_df(spark, indexed))
        .search(create_embeddings_df(spark, asked), 5)
        .collect()
        == []
    )
