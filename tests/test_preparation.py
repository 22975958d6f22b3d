"""Tests for data splits, nearest-neighbor search and oversampling, using brute-force references."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from staypower.ml.cells import KDTree, search_remote_queries, search_local_queries
from staypower.ml.neighbors import nearest_neighbors
from staypower.ml.oversampling import oversample
from staypower.ml.splitting import get_class_sizes, with_fold, with_split
from staypower.queries import preparation
from staypower.settings import Training
from tests.support import (
    FEATURES,
    pairwise_distances,
    assert_same_rows,
    create_points_df,
    read_pandas,
    collect_sorted_rows,
    standardize_features,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])


def create_labelled_df(spark, active_count, churned_count):
    return spark.range(active_count + churned_count).selectExpr(
        "id AS customer_id", f"int(id >= {active_count}) AS churned"
    )


def get_minority_points(features):
    minority_mask = (features.churned == int(features.churned.mean() <= 0.5)).to_numpy()
    return (
        features.customer_id[minority_mask].to_numpy(),
        standardize_features(features)[minority_mask],
    )


def validate_neighbours_and_get_distances(neighbors, ids, points, k=5):
    """Validate neighbor ranks, uniqueness and distances; return the reported and exact k-NN distances."""
    neighbors = neighbors.toPandas()
    distances = pairwise_distances(points)
    k = min(k, len(ids) - 1)
    index_by_id = {customer_id: index for index, customer_id in enumerate(ids)}
    neighbors = neighbors.assign(
        place=neighbors.customer_id.map(index_by_id)
    ).sort_values(["place", "neighbor_rank"])
    assert list(neighbors.neighbor_rank) == [*range(1, k + 1)] * len(ids)
    assert not neighbors.duplicated(["customer_id", "neighbor_id"]).any()
    pair_indices = neighbors.place.to_numpy(int), neighbors.neighbor_id.map(
        index_by_id
    ).to_numpy(int)
    np.testing.assert_allclose(neighbors.distance, distances[pair_indices], rtol=1e-6)
    return neighbors.distance.to_numpy().reshape(len(ids), k), np.sort(distances)[:, :k]


@pytest.mark.parametrize(("active", "churned"), [(1, 0), (3, 2), (603, 398)])
def test_split_and_folds_are_stratified(spark, active, churned):
    customers_df = create_labelled_df(spark, active, churned)
    split = with_split(customers_df).toPandas()
    folds = with_fold(customers_df).toPandas()
    assert len(split) == len(folds) == active + churned
    for label, class_size in enumerate([active, churned]):
        assert (split.data_split[split.churned == label] == "test").sum() == round(
            class_size / 5
        )
        assert (
            np.ptp(np.bincount(folds.fold_no[folds.churned == label], minlength=5)) <= 1
        )
    assert np.ptp(np.bincount(folds.fold_no, minlength=5)) <= 1


@pytest.mark.parametrize("assign", [with_split, with_fold])
def test_assignment_depends_on_seed_but_not_partitioning(spark, configure, assign):
    customers_df = create_labelled_df(spark, 300, 200)
    assignments = collect_sorted_rows(assign(customers_df))
    configure({"spark.sql.shuffle.partitions": "21"})
    assert (
        collect_sorted_rows(assign(customers_df.orderBy(desc("customer_id"))))
        == assignments
    )
    assert collect_sorted_rows(assign(customers_df, Training(seed=1))) != assignments


def test_split_is_uniform_across_id_ranges(spark):
    test_set = (
        with_split(create_labelled_df(spark, 10_000, 0))
        .where("data_split = 'test'")
        .toPandas()
    )
    assert (abs(np.bincount(test_set.customer_id // 2_500) - 500) < 70).all()


@PARAMETRIZE_DATASETS
def test_minority_neighbors_are_exact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    minority = get_minority_points(read_pandas(data_dir, "prior_features"))
    np.testing.assert_allclose(
        *validate_neighbours_and_get_distances(
            preparation.minority_nearest_neighbors(spark, data_dir), *minority
        )
    )


@PARAMETRIZE_DATASETS
def test_approx_neighbors_meet_recall_and_distance_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    minority = get_minority_points(read_pandas(data_dir, "prior_features"))
    approx_distances, exact_distances = validate_neighbours_and_get_distances(
        preparation.approx_minority_neighbors(spark, data_dir), *minority
    )
    assert (approx_distances > exact_distances[:, -1:] + 1e-9).mean() <= 0.1
    assert (
        approx_distances <= exact_distances * (1 + preparation.NEIGHBOR_SLACK) + 1e-9
    ).all()


@pytest.mark.parametrize(("each", "cell_points"), [(30, 3), (400, 100), (900, 10_000)])
def test_search_is_exact_with_duplicates_grid_points_and_outliers(
    spark, each, cell_points
):
    rng = np.random.default_rng(0)
    duplicate_points = np.full((each, 4), 0.1)
    grid_points = rng.integers(0, 4, (each, 4))
    points = rng.permutation(
        np.vstack([duplicate_points, grid_points, rng.standard_cauchy((each, 4))])
    )
    neighbors_df = nearest_neighbors(
        create_points_df(spark, points), len(points), 5, cell_points=cell_points
    )
    np.testing.assert_allclose(
        *validate_neighbours_and_get_distances(neighbors_df, range(len(points)), points)
    )


@pytest.mark.parametrize("count", [1, 2, 6])
def test_small_input_returns_all_other_points_as_neighbors(spark, count):
    points = np.arange(count * 2.0).reshape(count, 2) ** 2
    neighbors_df = nearest_neighbors(create_points_df(spark, points), count, 5)
    np.testing.assert_allclose(
        *validate_neighbours_and_get_distances(neighbors_df, range(count), points)
    )


def test_query_subset_matches_filtered_full_search(spark):
    points_df = create_points_df(spark, np.random.default_rng(1).normal(size=(600, 3)))
    query_filter = "customer_id % 3 = 0"
    subset_neighbors_df = nearest_neighbors(
        points_df, 600, 5, cell_points=50, seekers=points_df.where(query_filter)
    )
    assert_same_rows(
        subset_neighbors_df,
        nearest_neighbors(points_df, 600, 5, cell_points=50)
        .where(query_filter)
        .toArrow(),
    )


def test_kd_tree_limits_cell_size_for_duplicate_points():
    duplicates_with_ids = np.column_stack([np.ones((1_000, 3)), np.arange(1_000)])
    assert (
        max(
            len(rows)
            for _, rows in KDTree(duplicates_with_ids, 50).homes(duplicates_with_ids)
        )
        <= 50
    )


def test_remote_search_bounds_peak_memory_with_many_queries():
    points = np.random.default_rng(0).normal(size=(50_250, 3))
    ids = np.arange(50_250)
    search_radii = pa.array(np.full(len(ids), np.inf), mask=ids < 250)
    block_table = pa.table(
        {"customer_id": ids, "point": points.tolist(), "reach": search_radii}
    )
    tracemalloc.start()
    neighbors = search_remote_queries(5, 0.0, block_table)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(neighbors) == 50_000 and peak_bytes < 40 * 2**20
    expected_distances = np.sort(np.linalg.norm(points[:250] - points[-1], axis=1))[:5]
    np.testing.assert_allclose(neighbors["distance"][-1].as_py(), expected_distances)


def test_local_search_bounds_peak_memory_for_large_cell():
    rng, num_points = np.random.default_rng(0), 60_000
    points = np.pad(rng.normal(size=(num_points, 2)), ((0, 0), (0, 13)))
    ids = rng.permutation(num_points)
    cell_table = pa.table(
        {
            "customer_id": ids,
            "point": list(points),
            "seeks": ids % 3 == 0,
            "cell": 0 * ids,
        }
    )
    tracemalloc.start()
    neighbors = search_local_queries(KDTree(np.zeros((1, 16)), 1), 5, 0.0, cell_table)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(neighbors) == num_points and peak_bytes < 3 * points.nbytes
    nearest_indices = np.linalg.norm(points - points[ids == 0], axis=1).argsort()[1:6]
    assert (
        neighbors.sort_by("customer_id")["neighbor_id"][0].as_py()
        == ids[nearest_indices].tolist()
    )


@PARAMETRIZE_DATASETS
def test_synthetic_rows_interpolate_between_nearest_neighbors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = read_pandas(data_dir, "prior_features")
    oversampled = preparation.oversample_minority_class(spark, data_dir).toPandas()
    assert oversampled.churned.mean() == 0.5

    original = (
        oversampled[~oversampled.synthetic]
        .set_index("customer_id")
        .loc[features.customer_id]
    )
    assert original[["neighbor_id", "gap"]].isna().all(axis=None)
    np.testing.assert_allclose(
        original[FEATURES], standardize_features(features), atol=1e-9
    )

    synthetic, (ids, points) = oversampled[oversampled.synthetic], get_minority_points(
        features
    )
    index_by_id = {customer_id: index for index, customer_id in enumerate(ids)}
    source_idx = synthetic.customer_id.map(index_by_id)
    neighbor_idx = synthetic.neighbor_id.map(index_by_id)
    distances = pairwise_distances(points)
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.is_unique
    assert (
        distances[source_idx, neighbor_idx] <= np.sort(distances)[source_idx, 4] + 1e-9
    ).all()
    interpolated = points[source_idx] + synthetic.gap.to_numpy()[:, None] * (
        points[neighbor_idx] - points[source_idx]
    )
    np.testing.assert_allclose(synthetic[FEATURES], interpolated, atol=1e-9)


def test_class_sizes_are_logged_before_and_after_oversampling(spark, caplog):
    points_df = create_points_df(spark, np.eye(12), np.arange(12) >= 4)
    with caplog.at_level("INFO", "staypower"):
        oversample(points_df, get_class_sizes(points_df))
    assert (
        "Class sizes before balancing: {0: 4, 1: 8}; after: {0: 8, 1: 8}"
        in caplog.messages
    )


@pytest.mark.parametrize(("active", "rows_after"), [(0, 12), (1, 12), (2, 20), (6, 12)])
def test_oversampling_requires_two_minority_samples_and_class_imbalance(
    spark, active, rows_after
):
    points_df = create_points_df(spark, np.eye(12), np.arange(12) >= active)
    assert oversample(points_df, get_class_sizes(points_df)).count() == rows_after


def test_oversampling_is_independent_of_partitioning(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(0).integers(0, 3, (200, 3)), np.arange(200) < 50
    )
    class_sizes = get_class_sizes(points_df)
    first_df, second_df = (
        oversample(df, class_sizes).drop("point")
        for df in (points_df, points_df.repartition(7))
    )
    assert_same_rows(first_df, second_df.toArrow())


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_holdout_split,
        preparation.stratified_folds,
        preparation.minority_nearest_neighbors,
        preparation.oversample_minority_class,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_search_uses_one_cell_per_partition_despite_low_parallelism(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    points = np.random.default_rng(0).normal(size=(2_400, 2))
    points_df = create_points_df(spark, points)
    repartitioned_dfs = []
    original_repartition = type(points_df).repartitionById
    monkeypatch.setattr(
        type(points_df),
        "repartitionById",
        lambda *args: repartitioned_dfs.append(original_repartition(*args))
        or repartitioned_dfs[-1],
    )
    neighbors_df = nearest_neighbors(points_df, len(points), 5, cell_points=200)
    np.testing.assert_allclose(
        *validate_neighbours_and_get_distances(neighbors_df, range(len(points)), points)
    )
    local_search_df, remote_search_df = repartitioned_dfs
    for df in (local_search_df, remote_search_df):
        partition_counts = (
            df.groupBy(spark_partition_id().alias("partition"), "cell")
            .count()
            .toPandas()
        )
        assert (
            partition_counts.partition.is_unique
            and partition_counts["count"].max() < 500
        )
