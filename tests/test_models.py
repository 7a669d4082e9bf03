"""Test queries that have no SQL equivalent against brute-force results or held-out ratings."""

from itertools import product

import numpy as np
import pytest

from pickpost import limits
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend import lookalikes, scoring, sketches
from pickpost.plans import models
from pickpost.queries import items, mail, mail_sql, recommendations
from pickpost.queries.inputs import HOLDOUT_START, Inputs
from pickpost.queries.store_sql import STORE, STORE_AND_LOG
from pickpost.sources.catalogue import Catalogue
from tests.support import TINY_LIMITS, assert_same_table, collect_sorted_rows, run_sql
from tests.tables import generate_edge_case_tables, write_tables


class DenseRatings:
    """Dense user-item rating matrix built from a directory of tables, with both axes indexed in ID order."""

    def __init__(self, tables_dir: str):
        def build_index(table: str) -> dict[str, int]:
            ids = (
                run_sql(f"WITH {STORE} FROM {table} ORDER BY 1", tables_dir)
                .column(0)
                .to_pylist()
            )
            return {entity_id: idx for idx, entity_id in enumerate(ids)}

        self.user = build_index("users")
        self.item = build_index("catalogue")
        self.ratings = np.zeros((len(self.user), len(self.item)))
        self.early = np.zeros(self.ratings.shape, bool)
        for row in run_sql(f"WITH {STORE} FROM ratings", tables_dir).to_pylist():
            cell = self.user[row["user_id"]], self.item[row["item_id"]]
            self.ratings[cell], self.early[cell] = (
                row["rating"],
                row["written_at"] < HOLDOUT_START,
            )
        self.stars = np.maximum(self.ratings, 0)
        with np.errstate(invalid="ignore"):
            self.model = np.nan_to_num(np.corrcoef(self.ratings.T))
        np.fill_diagonal(self.model, 1)


def normalize_rows(matrix: np.ndarray, norm_order: int = 2) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, norm_order, axis=1, keepdims=True), 1e-300
    )


def percentile(values: np.ndarray, percent: int) -> float:
    """Return the nearest-rank percentile: the smallest value with at least `percent`% of values at or below it."""
    return np.sort(values)[-(-percent * len(values) // 100) - 1]


@pytest.fixture(params=["sample", "odd with tiny limits and a large catalogue"])
def tables(request, larger_tables, odd_tables):
    if request.param == "sample":
        return larger_tables
    request.getfixturevalue("configure")(TINY_LIMITS | {limits.CATALOGUE_ITEMS: 5})
    return odd_tables


def test_related_items_match_dense_random_walk_with_restart(spark, tables):
    dense = DenseRatings(tables)
    transition = normalize_rows(dense.stars.T, 1) @ normalize_rows(dense.stars, 1)
    restart = np.eye(len(dense.item))
    probabilities = restart
    for _ in range(10):
        probabilities = 0.85 * probabilities @ transition + 0.15 * restart
    np.fill_diagonal(probabilities, 0)
    expected = [
        (item, rank, related, row[related])
        for item, row in enumerate(probabilities)
        for rank, related in enumerate(np.argsort(-row.round(9), kind="stable")[:10], 1)
        if row[related] > 0
    ]
    actual = collect_sorted_rows(items.related_items_by_walk(spark, tables))
    actual_indexed = [
        (dense.item[item], rank, dense.item[related], score)
        for item, rank, related, score in actual
    ]
    np.testing.assert_allclose(actual_indexed, expected, atol=1e-12)


def test_biases_match_ridge_regression_solution(spark, tables):
    dense = DenseRatings(tables)
    is_rated = dense.stars > 0
    mean = dense.stars[is_rated].mean()
    counts = np.concatenate([is_rated.sum(axis=0), is_rated.sum(axis=1)])
    residuals = (dense.stars - mean) * is_rated
    normal_matrix = np.diag(counts + 5.0)
    num_items = len(dense.item)
    normal_matrix[num_items:, :num_items], normal_matrix[:num_items, num_items:] = (
        is_rated,
        is_rated.T,
    )
    biases = np.linalg.solve(
        normal_matrix, np.concatenate([residuals.sum(axis=0), residuals.sum(axis=1)])
    )
    keys = [("item", item) for item in dense.item] + [
        ("user", user) for user in dense.user
    ]
    actual = collect_sorted_rows(items.rating_bias_baseline(spark, tables))
    assert [row[:3] for row in actual] == [
        (*key, count) for key, count in zip(keys, counts) if count
    ]
    np.testing.assert_allclose(
        [row[3] for row in actual], mean + biases[counts > 0], atol=1e-9
    )


def test_principal_components_are_the_leading_eigenpairs(spark, tables):
    dense = DenseRatings(tables)
    actual = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                items.item_principal_components(spark, tables)
            )
        ]
    )
    eigenvalues = actual[:: len(dense.item), 0]
    eigenvectors = actual[:, 1].reshape(5, -1).T
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(dense.model)[:-6:-1], atol=1e-9
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        dense.model @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )


@pytest.mark.parametrize("in_a_tree", [False, True])
def test_score_cutoffs_are_within_one_percentile(
    spark, tables, configure, monkeypatch, in_a_tree
):
    if in_a_tree:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 23})
        monkeypatch.setattr(scoring, "SUMMARIES_PER_MERGE", 6)
    dense = DenseRatings(tables)
    scores = dense.ratings @ dense.model
    actual = collect_sorted_rows(recommendations.approx_score_cutoffs(spark, tables))
    assert [row[:2] for row in actual] == [
        (item, percent) for item in dense.item for percent in (50, 90, 95)
    ]
    for item, percent, cutoff in actual:
        item_scores = scores[:, dense.item[item]]
        assert (
            percentile(item_scores, percent - 1) - 1e-9
            <= cutoff
            <= percentile(item_scores, percent + 1) + 1e-9
        )
    assert (np.diff(np.reshape([row[2] for row in actual], (-1, 3))) >= 0).all()


def test_digest_sizes_are_within_one_percentile(spark, tables):
    sql = f"SELECT strlen(digest) - strlen(usr_mgr_no::TEXT) AS bytes, entries FROM ({mail_sql.DIGESTS})"
    sizes = run_sql(sql, tables)
    actual = collect_sorted_rows(mail.approx_digest_sizes(spark, tables))
    assert [row[:3] for row in actual] == list(
        product(sizes.column_names, (50, 90, 95, 99), [len(sizes)])
    )
    for measure, percent, _, estimate in actual:
        assert (
            percentile(sizes[measure], percent - 1)
            <= estimate
            <= percentile(sizes[measure], percent + 1)
        )


def test_rater_estimates_are_close_to_exact_counts(spark, tables):
    sql = f"""WITH {STORE_AND_LOG}
        SELECT item_id, period, count(*) AS puts, count(DISTINCT user_id) AS raters
        FROM (SELECT *, unnest([{mail_sql.utc_day("written_at")}::TEXT, 'all']) AS period FROM puts)
        GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(sql, tables).to_pylist()]
    actual = collect_sorted_rows(items.approx_item_raters(spark, tables))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(approx[3] - exact[3]) <= max(1, 0.03 * exact[3])
        for approx, exact in zip(actual, expected)
    )


def assert_finds_similar_pairs(
    actual: list[tuple], ratings: np.ndarray, item_index: dict
) -> None:
    cosines = np.triu(normalize_rows(ratings.T) @ normalize_rows(ratings.T).T, 1)
    estimates = {(item_index[i], item_index[j]): cosine for i, j, cosine in actual}
    required_pairs = set(map(tuple, np.argwhere(cosines >= 0.3)))
    assert required_pairs and required_pairs <= set(estimates)
    for pair, estimate in estimates.items():
        assert cosines[pair] >= 0.2 and abs(cosines[pair] - estimate) <= 0.05


def test_similar_item_pairs(spark, tables):
    dense = DenseRatings(tables)
    actual = collect_sorted_rows(items.approx_similar_item_pairs(spark, tables))
    assert_finds_similar_pairs(actual, dense.stars, dense.item)


def test_similar_item_pairs_with_heavily_downsampled_ratings(spark):
    cells_df = (
        spark.range(2_400_000)
        .selectExpr("id DIV 8 AS user", "id % 8 AS item", "pmod(hash(id), 100) AS lot")
        .filter("lot < if(user % 2 = item % 2, 20 + 10 * item, 5)")
        .selectExpr("*", "1D + lot % 5 AS rating")
    )
    ratings_df = cells_df.selectExpr(
        "string(user) AS user_id", "string(item) AS item_id", "rating"
    )
    rating_matrix = np.zeros((300_000, 8))
    table = cells_df.toArrow()
    rating_matrix[table["user"], table["item"]] = table["rating"]
    actual = collect_sorted_rows(
        sketches.similar_pairs(ratings_df, Catalogue.of(ratings_df))
    )
    assert_finds_similar_pairs(
        actual, rating_matrix, {str(item): item for item in range(8)}
    )


def compute_user_cosine_similarities(dense: DenseRatings) -> np.ndarray:
    cosines = normalize_rows(dense.stars) @ normalize_rows(dense.stars).T
    np.fill_diagonal(cosines, 0)
    return cosines


def test_similar_users_approximate_exact_nearest_neighbours(spark, tables):
    dense = DenseRatings(tables)
    cosines = compute_user_cosine_similarities(dense)
    actual = collect_sorted_rows(recommendations.approx_similar_users(spark, tables))
    exact_cosines = [
        cosines[dense.user[user], dense.user[neighbour]]
        for user, _, neighbour, _ in actual
    ]
    np.testing.assert_allclose([row[3] for row in actual], exact_cosines, atol=1e-12)
    assert (
        min(exact_cosines) > 0
        and sum(exact_cosines) >= 0.97 * np.sort(cosines)[:, -10:].sum()
    )
    assert len({(user, neighbour) for user, _, neighbour, _ in actual}) == len(actual)
    for prev_row, (user, rank, _, cosine) in zip([(None,), *actual], actual):
        assert (
            (rank == prev_row[1] + 1 <= 10 and cosine <= prev_row[3])
            if prev_row[0] == user
            else rank == 1
        )


def test_similar_users_do_not_depend_on_partitioning(spark, larger_tables, configure):
    expected = collect_sorted_rows(
        recommendations.approx_similar_users(spark, larger_tables)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": 200,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_rows(recommendations.approx_similar_users(spark, larger_tables))
        == expected
    )


def test_small_search_window_preserves_neighbour_quality(spark, larger_tables):
    neighbours_df = lookalikes.similar_users(
        Inputs(spark, larger_tables).positive_matrix(), window=32
    )
    exact_cosine_sum = np.sort(
        compute_user_cosine_similarities(DenseRatings(larger_tables))
    )[:, -10:].sum()
    assert neighbours_df.groupBy().sum("cosine").first()[0] >= 0.9 * exact_cosine_sum


def test_windowed_search_handles_many_identical_users(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "string(id) AS user_id", "'hot' AS item_id", "5D AS rating"
    )
    neighbours_df = lookalikes.similar_users(
        RatingMatrix.of(ratings_df, Catalogue.of(ratings_df)).stored()
    )
    stats = neighbours_df.selectExpr(
        "count(DISTINCT user_id, neighbour_id)", "max(rank)", "min(cosine)"
    ).first()
    assert tuple(stats) == (200_000, 10, 1.0)


def test_recommendations_are_consistent_with_returned_neighbours(spark, tables):
    dense = DenseRatings(tables)
    cosines = compute_user_cosine_similarities(dense)
    catalogue_ids = list(dense.item)
    cosine_sum = 0
    actual = collect_sorted_rows(
        recommendations.recommend_from_similar_users(spark, tables)
    )
    assert [row[0] for row in actual] == [
        user for user, idx in dense.user.items() if dense.stars[idx].any()
    ]
    for user_id, neighbour_ids, item_ids in actual:
        user, neighbours = dense.user[user_id], [
            dense.user[neighbour_id] for neighbour_id in neighbour_ids
        ]
        assert (
            neighbours == sorted(set(neighbours))
            and len(neighbours) <= 10
            and cosines[user, neighbours].all()
        )
        scores = (
            cosines[user, neighbours]
            @ dense.stars[neighbours]
            * (dense.stars[user] == 0)
        )
        assert item_ids == [
            catalogue_ids[i]
            for i in np.argsort(-scores.round(6), kind="stable")[:10]
            if scores[i]
        ]
        cosine_sum += cosines[user, neighbours].sum()
    assert cosine_sum >= 0.97 * np.sort(cosines)[:, -10:].sum()


def test_user_segments_converge_to_compact_clusters(spark, tables, tmp_path):
    dense = DenseRatings(tables)
    inputs = Inputs(spark, tables)
    actual = collect_sorted_rows(
        models.segment_users(
            spark, inputs.cells_path, inputs.master_path, f"{tmp_path}/out"
        )
    )
    assert [row[0] for row in actual] == [
        user for user, idx in dense.user.items() if dense.stars[idx].any()
    ]
    points = normalize_rows(dense.stars[dense.stars.any(axis=1)])
    segments = np.array([row[1] for row in actual])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(12)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    np.testing.assert_allclose(
        [row[2] for row in actual], assigned_sq_distances, atol=1e-9
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    saved_centroids = np.zeros(centroids.shape)
    for segment, item, weight in spark.read.parquet(
        f"{tmp_path}/out/centres"
    ).collect():
        saved_centroids[segment, dense.item[item]] = weight
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-12)


def test_rating_model_outperforms_mean_baseline(spark, tables, tmp_path):
    dense = DenseRatings(tables)
    inputs = Inputs(spark, tables)
    training, held_out = (
        dense.stars[(dense.stars > 0) & split_mask]
        for split_mask in (dense.early, ~dense.early)
    )
    input_paths = inputs.cells_path, inputs.master_path
    predictions_df = models.train_rating_model(
        spark, *input_paths, HOLDOUT_START, f"{tmp_path}/out"
    )
    ratings, predictions = np.array(
        [row[2:] for row in collect_sorted_rows(predictions_df)]
    ).T
    assert ratings.tolist() == held_out.tolist()
    assert training.min() <= predictions.min() and predictions.max() <= training.max()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((ratings - predicted) ** 2))
        for predicted in (predictions, training.mean())
    )
    report = spark.read.parquet(f"{tmp_path}/out/report").first()
    assert (report.rmse, report.baseline_rmse) == pytest.approx((rmse, baseline_rmse))
    if len(training) >= 10_000:
        assert rmse <= 0.76 * baseline_rmse


def test_factor_recommendations_outperform_popularity_baseline(spark, tables, tmp_path):
    dense = DenseRatings(tables)
    inputs = Inputs(spark, tables)
    seen, held_out = (
        (dense.stars > 0) & split_mask for split_mask in (dense.early, ~dense.early)
    )
    input_paths = inputs.cells_path, inputs.master_path
    recs_df = models.train_taste_model(
        spark, *input_paths, HOLDOUT_START, f"{tmp_path}/out"
    )
    recs_by_user = {user: [] for user in np.flatnonzero(seen.any(axis=1))}
    for user, rank, item, score in collect_sorted_rows(recs_df):
        recs_by_user[dense.user[user]].append((rank, dense.item[item], score))

    hits = {"factors": 0, "popularity": 0}
    items_by_popularity = np.argsort(-seen.sum(axis=0), kind="stable")
    for user, user_recs in recs_by_user.items():
        ranks, recommended_items, scores = map(list, zip(*user_recs))
        popular_items = items_by_popularity[~seen[user, items_by_popularity]][:10]
        assert ranks == list(range(1, len(popular_items) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert (
            len(set(recommended_items)) == len(recommended_items)
            and not seen[user, recommended_items].any()
        )
        hits["factors"] += held_out[user, recommended_items].sum()
        hits["popularity"] += held_out[user, popular_items].sum()
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/report")
            .select("method", "hits")
            .collect()
        )
        == hits
    )
    if seen.sum() >= 10_000:
        assert hits["factors"] >= 1.6 * hits["popularity"]


def test_held_out_ratings_do_not_leak_into_training(spark, odd_tables, tmp_path):
    rows_by_table = generate_edge_case_tables()
    rows_by_table["rating_cells"] = [
        (
            user,
            family,
            item,
            "1" if written_at >= HOLDOUT_START and value == "5" else value,
            written_at,
        )
        for user, family, item, value, written_at in rows_by_table["rating_cells"]
    ]
    modified_tables = write_tables(tmp_path, **rows_by_table)
    for query in (
        recommendations.factor_rating_model,
        recommendations.factor_recommendations,
    ):
        results = [
            query(spark, tables).drop("rating").toArrow()
            for tables in (odd_tables, modified_tables)
        ]
        assert_same_table(*results)
