"""Tests for the recommender jobs, using a store small enough to verify by hand."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.stat import Correlation

from pickpost import limits
from pickpost.operators.matrix import panels
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend import lookalikes, scoring
from pickpost.operators.recommend.lists import recommend
from pickpost.operators.recommend.similarity import corater_correlation, correlation
from pickpost.operators.recommend.vectors import ml_vectors
from pickpost.operators.store.scores import parse_score_cells
from pickpost.plans import loading, recommender, refresh
from pickpost.queries import (
    items,
    items_sql,
    recommendations,
    recommendations_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from pickpost.queries.inputs import Inputs
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.tables import CELLS_SCHEMA
from pickpost.storage.layouts import cell_store, read_cells
from pickpost.storage.quarantine import read_quarantine
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import (
    JULY,
    MAY,
    cells,
    lines,
    generate_edge_case_tables,
    write_table,
    write_tables,
)

RATINGS = {
    "u1": {"i1": 5, "i2": 3, "i5": 2},
    "u2": {"i1": 4, "i5": 1, "i3": "x"},
    "u3": {"i1": 1, "i2": 1, "i4": 5, "i5": 2},
    "u4": {"i4": 4, "i5": 2, "gone": 5},
    "u5": {"i1": 2, "i4": 1, "i5": 2},
}
ITEM_MASTER = ["i4", "i2", "", "i5", "i1", "i3", "i2"]
EXPECTED_RANKINGS = {
    "u1": {"i2": 6.644901, "i1": 5.912682, "i5": 0.872336, "i3": 0, "i4": -4.151983},
    "u2": {"i1": 3.568669, "i2": 2.710123, "i3": 0, "i5": -0.725324, "i4": -3.018962},
    "u3": {"i4": 4.834263, "i5": 4.295323, "i2": 1.051395, "i3": 0, "i1": -3.640498},
    "u4": {"i4": 4.953463, "i5": 3.906925, "i3": 0, "i2": -0.295111, "i1": -4.358356},
    "u5": {"i2": 1.624281, "i5": 1.614069, "i1": 0.263414, "i4": 0.205616, "i3": 0},
}
EXPECTED_ROWS = [
    (user, f"score{rank}", item, score)
    for user, ranking in EXPECTED_RANKINGS.items()
    for rank, (item, score) in enumerate(ranking.items())
]


def create_store(spark, base_dir: Path, ratings: dict) -> tuple[str, str]:
    scan_rows = [*cells(ratings), ("u1", "profile", "plan", "paid", MAY)]
    loading.create_store(
        spark,
        write_table(base_dir / "scan.parquet", "rating_cells", scan_rows),
        f"{base_dir}/store",
    )
    (base_dir / "master.txt").write_text("\n".join(ITEM_MASTER))
    return f"{base_dir}/store", f"{base_dir}/master.txt"


def read_recommendations(spark, store_path: str) -> list[tuple]:
    scores_df = parse_score_cells(cell_store(spark, store_path).read())
    return collect_sorted_rows(
        scores_df.selectExpr(
            "user_id", "qualifier", "item_id", "round(score, 6) AS score"
        )
    )


def to_dense_matrix(pairs_df) -> np.ndarray:
    values = np.array([corr for _, _, corr in collect_sorted_rows(pairs_df)])
    return values.reshape(2 * [round(len(values) ** 0.5)])


def test_job_writes_scores_and_preserves_other_cells_after_interruption(
    spark, tmp_path, stop_before
):
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    stop_before("cells/", "swap")
    with pytest.raises(Stopped):
        recommender.run_recommender(spark, store_path, master_path, partitions=3)
    assert read_recommendations(spark, store_path) == []

    for num_partitions in (3, 1):
        recommender.run_recommender(spark, store_path, master_path, num_partitions)
        assert read_recommendations(spark, store_path) == EXPECTED_ROWS
    family_counts_df = cell_store(spark, store_path).read().groupBy("family").count()
    assert collect_sorted_rows(family_counts_df) == [
        ("evaluation", 26),
        ("profile", 1),
        ("score", 25),
    ]
    rejected_df = read_quarantine(spark, f"{store_path}/quarantine/ratings").drop(
        "written_at"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("u2", "i3", "x", "bad_value"),
        ("u4", "gone", "5", "unknown_item"),
    ]


def test_catalogue_over_size_limit_produces_same_store(spark, tmp_path, configure):
    configure({limits.CATALOGUE_ITEMS: 2})
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    recommender.run_recommender(spark, store_path, master_path)
    assert read_recommendations(spark, store_path) == EXPECTED_ROWS
    assert (
        cell_store(spark, store_path)
        .read()
        .filter("family = 'evaluation'")
        .distinct()
        .count()
        == 26
    )


def test_only_models_with_full_item_vectors_reject_oversized_catalogue(
    spark, odd_tables, configure
):
    configure({limits.CATALOGUE_ITEMS: 5, limits.VECTOR_ITEMS: 5})
    assert_matches_sql(
        items.similar_items(spark, odd_tables), items_sql.SIMILAR_ITEMS, odd_tables
    )
    assert_matches_sql(
        store.rating_vectors(spark, odd_tables), store_sql.RATING_VECTORS, odd_tables
    )
    with pytest.raises(ValueError, match="vectorItems"):
        items.item_principal_components(spark, odd_tables)


def test_rerun_with_smaller_item_master_removes_stale_scores(spark, tmp_path):
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    recommender.run_recommender(spark, store_path, master_path)
    Path(master_path).write_text("i1\ni2")
    recommender.run_recommender(spark, store_path, master_path)
    actual = read_recommendations(spark, store_path)
    assert [row[:2] for row in actual] == [
        (user, f"score{rank}") for user in RATINGS for rank in (0, 1)
    ]
    assert {row[2] for row in actual} == {"i1", "i2"}


@pytest.mark.parametrize(
    "settings", [{}, {limits.PANEL_CELLS: 10}, {limits.CATALOGUE_ITEMS: 2}]
)
def test_job_uses_requested_partition_count_and_scans_store_twice(
    spark, tmp_path, configure, written_plans, settings
):
    configure(settings)
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    recommender.run_recommender(spark, store_path, master_path, partitions=13)
    assert any(
        ", 13), REPARTITION_BY_NUM" in plan and "InArrow" in plan
        for plan in written_plans
    )
    assert sum(plan.count("EqualTo(family,evaluation)") for plan in written_plans) == 2


def test_saved_model_scoring_supports_single_user_store(spark, tmp_path):
    puts = [(1, "u9", "i1", "3", JULY, JULY)]
    cell_rows = cells({"u1": RATINGS["u1"]})
    data_dir = write_tables(
        tmp_path,
        item_master=lines(*ITEM_MASTER),
        rating_cells=cell_rows,
        rating_puts=puts,
    )
    actual_df = recommendations.score_with_saved_model(spark, data_dir)
    assert_matches_sql(
        actual_df, recommendations_sql.LISTS_FROM_EARLIER_MODEL, data_dir
    )
    assert_matches_sql(
        streams.stream_rescore_users(spark, data_dir),
        streams_sql.RESCORED_LISTS,
        data_dir,
    )


def create_rating_matrix(spark, item_ratings: dict[str, list[float]]) -> RatingMatrix:
    rows = [
        (user, item, float(rating))
        for item in item_ratings
        for user, rating in enumerate(item_ratings[item])
    ]
    ratings_df = spark.createDataFrame(
        rows, "user_id int, item_id string, rating double"
    )
    return RatingMatrix.of(ratings_df, Catalogue.of(ratings_df)).stored()


def test_correlation_is_scale_invariant_at_extreme_magnitudes(spark):
    unscaled = np.array([[1, 2, 5, 0], [0, 0, 9, 1], [3, 1, 0, -2.0]])
    model = correlation(
        create_rating_matrix(
            spark, dict(zip("abc", unscaled * [[1], [1e160], [1e-170]]))
        )
    )
    np.testing.assert_allclose(
        to_dense_matrix(model.cells), np.corrcoef(unscaled), atol=1e-12
    )


def test_corater_correlation_preserves_precision_at_extreme_offsets_and_scales(spark):
    item_ratings = {
        "a": [1, 2, 5],
        "b": [5.0001, 5.0002, 5.0004, 1],
        "c": [100000.1, 100000.2, 100000.4, 1],
        "d": [1e8 + 1, 1e8 + 2, 1e8 + 4, 1],
        "e": [1e160, 2e160, 4e160, 1],
        "f": [1e-170, 2e-170, 4e-170, 1],
        "g": [0.1, 0.1, 0.1, 1],
        "h": [3, 3, 3, 1],
    }
    actual_df = corater_correlation(create_rating_matrix(spark, item_ratings)).filter(
        "item_i = 'a'"
    )
    assert [row[-1] for row in collect_sorted_rows(actual_df)] == [0.995870595] * 5 + [
        None
    ] * 2


@pytest.mark.parametrize(
    "query, sql",
    [
        (recommendations.item_audience, recommendations_sql.AUDIENCES),
        (recommendations.explain_recommendations, recommendations_sql.EXPLANATIONS),
    ],
    ids=["audiences", "reasons"],
)
def test_matches_sql_across_blocks_shards_and_panels(
    spark, larger_tables, configure, monkeypatch, query, sql
):
    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 50, limits.PANEL_CELLS: 30_000}
    )
    monkeypatch.setattr(panels, "SHARD_ROWS", 900)
    assert_matches_sql(query(spark, larger_tables), sql, larger_tables)


def test_fewer_than_two_users_raises_without_modifying_store(spark, tmp_path):
    store_path, master_path = create_store(spark, tmp_path, {"u1": RATINGS["u1"]})
    with pytest.raises(ValueError, match="at least two users"):
        recommender.run_recommender(spark, store_path, master_path)
    with pytest.raises(ValueError, match="at least two users"):
        recommender.save_model(spark, store_path, master_path, f"{tmp_path}/model")
    assert cell_store(spark, store_path).latest() == 1


def test_stored_recommendations_add_no_join_to_rating_reads(spark, tmp_path):
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    recommender.run_recommender(spark, store_path, master_path)
    assert "Join" not in get_physical_plan(read_cells(spark, store_path))
    updates_df = spark.createDataFrame(cells({"u1": {"i1": 1}}, JULY), CELLS_SCHEMA)
    cell_store(spark, store_path).upsert(updates_df)
    assert collect_sorted_rows(
        read_cells(spark, store_path).filter("user_id = 'u1' AND qualifier = 'i1'")
    ) == collect_sorted_rows(updates_df)


def test_fill_store_raises_when_store_is_missing(spark, tmp_path):
    _, master_path = create_store(spark, tmp_path, RATINGS)
    with pytest.raises(FileNotFoundError, match="no cell store"):
        recommender.fill_store(spark, f"{tmp_path}/mistyped", master_path)


def test_fill_store_is_idempotent(spark, tmp_path):
    store_path, master_path = create_store(spark, tmp_path, RATINGS)
    assert recommender.fill_store(spark, store_path, master_path) == 10
    versions = cell_store(spark, store_path).versions()
    assert recommender.fill_store(spark, store_path, master_path) == 0
    assert cell_store(spark, store_path).versions() == versions


def test_scoring_uses_supplied_matrix_and_rejects_item_mismatch(spark, tmp_path):
    store_path, _ = create_store(spark, tmp_path, {"u1": {"a:b": 2, "c": 3}})
    spark.createDataFrame([("c",), ("a:b",)], "item_id string").write.parquet(
        f"{tmp_path}/items"
    )
    pairs = [
        ("a:b", "a:b", 1.0),
        ("a:b", "c", 10.0),
        ("c", "a:b", 0.0),
        ("c", "c", 1.0),
    ]

    def score_with_matrix(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, recommender.CORRELATION).write.parquet(
            f"{tmp_path}/{name}"
        )
        recommender.score_store(
            spark, store_path, f"{tmp_path}/items", f"{tmp_path}/{name}"
        )

    invalid_matrices = {
        "short": pairs[:3],
        "extra": [*pairs, ("d", "d", 1.0)],
        "repeated": [*pairs[:3], pairs[0]],
    }
    for name, rows in invalid_matrices.items():
        with pytest.raises(ValueError, match="does not match the item list"):
            score_with_matrix(name, rows)
    score_with_matrix("whole", pairs)
    assert read_recommendations(spark, store_path) == [
        ("u1", "score0", "a:b", 32.0),
        ("u1", "score1", "c", 3.0),
    ]


def test_scores_wide_pivots_score_cells_into_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, item_master=lines(*ITEM_MASTER), rating_cells=cells(RATINGS)
    )
    wide_df = recommendations.scores_wide(spark, data_dir)
    assert wide_df.columns == ["user_id", *(f"score{rank}" for rank in range(100))]
    actual = [
        (row.user_id, column, value.split(":")[0], round(float(value.split(":")[1]), 6))
        for row in wide_df.collect()
        for column, value in row.asDict().items()
        if column != "user_id" and value is not None
    ]
    assert sorted(actual) == EXPECTED_ROWS


def test_correlation_handles_constant_items_and_large_offsets(
    spark, tmp_path, any_limits
):
    base_ratings = np.array(
        [[1, 2, 0], [2, 1, 4], [5, 4, 0], [3, 3, 1], [4, 1, 2], [1, 1, 5], [2, 5, 3]]
    )
    ratings = {
        f"u{i}": {"a": 1e9 + a, "b": 1e9 + b, "c": c, "same": 0.1}
        for i, (a, b, c) in enumerate(base_ratings)
    }
    data_dir = write_tables(
        tmp_path, item_master=lines("a", "b", "c", "same"), rating_cells=cells(ratings)
    )
    expected = np.eye(4)
    expected[:3, :3] = np.corrcoef(base_ratings.T)
    for query in (items.item_correlation, items.refresh_correlation):
        np.testing.assert_allclose(
            to_dense_matrix(query(spark, data_dir)), expected, atol=1e-12
        )
    corater_corr = {
        row[:2]: row[3]
        for row in collect_sorted_rows(items.corater_correlation(spark, data_dir))
    }
    assert (
        corater_corr["a", "b"] == round(expected[0, 1], 9)
        and corater_corr["c", "same"] is None
    )
    assert ("same", 1, 7, 0, "constant") in collect_sorted_rows(
        store.catalogue_audit(spark, data_dir)
    )


@pytest.mark.parametrize(
    "operator",
    [
        recommend,
        scoring.audience,
        scoring.score_cutoffs,
        lambda _, matrix: lookalikes.recommend_from_users(
            matrix, lookalikes.similar_users(matrix)
        ),
    ],
)
def test_supports_numeric_user_ids(spark, operator):
    def run_operator(user_id_expr: str):
        ratings_df = spark.range(23).selectExpr(
            user_id_expr, "string(id % 7)", "id + 1D"
        )
        ratings_df = ratings_df.toDF("user_id", "item_id", "rating")
        matrix = RatingMatrix.of(ratings_df, Catalogue.of(ratings_df))
        return operator(correlation(matrix), matrix)

    string_id_df = run_operator("string(id % 5)")
    numeric_id_df = run_operator("id % 5")
    cast_df = numeric_id_df.selectExpr(
        *(f"CAST({column} AS {dtype})" for column, dtype in string_id_df.dtypes)
    )
    assert_same_table(cast_df.toArrow(), string_id_df.toArrow())


def test_correlation_matches_mllib(spark, sample_tables):
    matrix = Inputs(spark, sample_tables).matrix().stored()
    expected = Correlation.corr(ml_vectors(matrix), "features").first()[0].toArray()
    assert np.isnan(expected).any()
    np.testing.assert_allclose(
        to_dense_matrix(correlation(matrix, undefined=np.nan).cells),
        expected,
        atol=1e-12,
    )
    saved_matrix = to_dense_matrix(items.item_correlation(spark, sample_tables))
    np.testing.assert_allclose(saved_matrix, np.nan_to_num(expected), atol=1e-12)


def test_vectors_are_exported_in_user_order(spark, odd_tables, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    inputs = Inputs(spark, odd_tables)
    recommender.export_vectors(
        spark, inputs.cells_path, inputs.master_path, f"{tmp_path}/out"
    )
    part_files = sorted((tmp_path / "out/vectors").glob("*.parquet"))
    user_ids = [
        user_id
        for part_file in part_files
        for user_id in pq.read_table(part_file)["user_id"].to_pylist()
    ]
    assert len(part_files) > 1 and user_ids == sorted(set(user_ids))
    item_indices = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/items"))
    assert [index for _, index in item_indices] == list(range(17))


def test_family_filter_is_pushed_down_to_scan(spark, odd_tables):
    plan = get_physical_plan(store.user_keys(spark, odd_tables))
    assert (
        "EqualTo(family,evaluation)" in plan
        and "struct<user_id:string,family:string>" in plan
    )


def test_incremental_refresh_after_interruption_matches_full_rebuild(
    spark, odd_tables, tmp_path, stop_before
):
    inputs = Inputs(spark, odd_tables)
    model_dir = f"{tmp_path}/model"
    puts = generate_edge_case_tables()["rating_puts"]
    early_puts_path = write_table(tmp_path / "early.parquet", "rating_puts", puts[:150])
    late_puts_path = write_table(tmp_path / "late.parquet", "rating_puts", puts[120:])
    refresh.start_model(spark, inputs.cells_path, inputs.master_path, model_dir)
    stop_before("/sums/")
    with pytest.raises(Stopped):
        refresh.refresh_model(spark, late_puts_path, model_dir)
    refreshed_df = refresh.refresh_model(spark, early_puts_path, model_dir)
    assert_matches_sql(refreshed_df, items_sql.CORRELATION_AFTER_PUTS, odd_tables)

    paths_before_replay = set(Path(model_dir, "sums").iterdir())
    replayed_df = refresh.refresh_model(spark, late_puts_path, model_dir)
    assert_matches_sql(replayed_df, items_sql.CORRELATION_AFTER_PUTS, odd_tables)
    assert set(Path(model_dir, "sums").iterdir()) == paths_before_replay


def test_corrected_outlier_rating_leaves_no_residual_error_in_model(spark, tmp_path):
    ratings_with_outlier = RATINGS | {"u1": RATINGS["u1"] | {"i1": "1e18"}}
    data_dir = write_tables(
        tmp_path,
        item_master=lines(*ITEM_MASTER),
        rating_cells=cells(ratings_with_outlier),
        rating_puts=[(1, "u1", "i1", "5", JULY, JULY)],
    )
    assert_matches_sql(
        items.refresh_correlation(spark, data_dir),
        items_sql.CORRELATION_AFTER_PUTS,
        data_dir,
    )
