"""Tests for the model operators on small synthetic vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainsieve.operators.detection import clusters, pca
from chainsieve.operators.detection.cells import index_points
from chainsieve.operators.detection.density import (
    APPROXIMATE_SLACK,
    APPROXIMATE_STRIDE,
    local_outlier_factors,
    weighted_neighbourhoods,
)
from chainsieve.operators.detection.detector import detect
from chainsieve.operators.detection.forest import (
    ForestSettings,
    attribute_scores,
    draw_samples,
    expected_path_length,
    forests_to_nodes,
)
from chainsieve.operators.detection.neighbours import nearest_neighbours
from chainsieve.operators.detection.quantiles import (
    exact_quantiles,
    inlier_fraction,
    label_outliers,
    thresholds,
)
from chainsieve.operators.detection.scaling import standardize
from chainsieve.schemas import FEATURES
from chainsieve.session import TASK_ROWS_KEY, changed_settings
from chainsieve.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, create_df


def create_vectors_df(spark, **points_by_chain):
    rows = [
        (chain, np.atleast_1d(point).tolist())
        for chain, points in points_by_chain.items()
        for point in points
    ]
    indexed_rows = [
        (chain, f"{point_id:06d}", point_id, point)
        for point_id, (chain, point) in enumerate(rows)
    ]
    return create_df(
        spark,
        indexed_rows,
        "chain string, user_address string, id bigint, vector array<double>",
    )


def collect_column(df, column):
    return np.array([row[column] for row in df.orderBy("user_address").collect()])


def generate_heavy_tailed_points(num_points, width=4):
    """Generate points with Poisson values in half the dimensions and heavy-tailed log-normal values in the rest."""
    rng = np.random.default_rng(num_points)
    return np.hstack(
        [
            rng.poisson(1, (num_points, width // 2)),
            rng.lognormal(-3, 2.5, (num_points, width // 2)),
        ]
    )


def test_standardize_uses_population_stddev_per_group(spark):
    scaled_df = standardize(
        create_vectors_df(
            spark,
            a=[[1, 0.1], [2, 0.1], [3, 0.1]],
            b=[[5, 1e300], [7, -1e300]],
            c=[[4, 4]],
        )
    )
    expected = [[-1.224745, 0], [0, 0], [1.224745, 0], [-1, 1], [1, -1], [0, 0]]
    np.testing.assert_allclose(collect_column(scaled_df, "vector"), expected, atol=1e-6)


def test_expected_path_lengths():
    np.testing.assert_allclose(
        expected_path_length(np.array([1, 2, 3, 10, 256])),
        [0, 1, 1.207392, 3.748880, 10.244771],
        atol=1e-6,
    )


def test_identical_rows_and_single_row_groups_are_not_outliers(spark):
    labelled_df = detect(
        materialize(
            create_vectors_df(
                spark, equal=[[1, 2]] * 300, lone=[[3, 4]], pair=[[0, 0], [1, 1]]
            )
        )
    ).labelled
    assert_same_rows(labelled_df.select("score", "label").distinct(), [(0.5, 1)])


def test_forest_fit_on_sample_pool_approximates_fit_on_full_group(spark):
    points = generate_heavy_tailed_points(8000)
    detection = detect(
        materialize(create_vectors_df(spark, a=points)),
        settings=ForestSettings(trees=100, sample_rows=32),
    )
    roots_df = forests_to_nodes(detection.detector.forests.df).where("node = 1")
    assert_same_rows(
        roots_df.select("tree", "sample_rows"), [(tree, 32) for tree in range(100)]
    )
    errors = np.abs(
        collect_column(detection.scores.df, "score")
        - brute_force.isolation_forest_scores(points, 1000, sample_rows=32)
    )
    assert errors.mean() < 0.02 and errors.max() < 0.1


@pytest.mark.parametrize("size", [10, 300, 30_000, 10**10])
def test_tree_samples_are_independent_for_any_group_size(size):
    samples = draw_samples(size, ForestSettings(), np.random.default_rng(0))
    sample_size = min(size, 256)
    assert all(len(set(sample)) == sample_size for sample in samples)
    assert (
        samples.max() + 1
        == len(np.unique(samples))
        == pytest.approx(size * (1 - (1 - sample_size / size) ** 100), rel=0.01)
    )


def test_injected_outlier_is_detected_and_attributed_to_correct_feature(spark):
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [0, 40, 0]])
    detection = detect(materialize(create_vectors_df(spark, a=points)))
    attributions_df = attribute_scores(
        detection.outliers.where("id = 200"), detection.detector.forests
    )
    assert [row.feature for row in attributions_df.where("share > 0.5").collect()] == [
        FEATURES[1]
    ]


@pytest.mark.parametrize("strategy", ["spark", "large_scale"])
def test_quantiles_are_exact(spark, request, strategy):
    request.getfixturevalue(strategy)
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(0, 20, 700),
        "tied": np.r_[np.ones(500), rng.random(7)],
        "close": 0.5 + np.arange(301) * 2.0**-52,
        "negative": -rng.random(2),
        "lone": np.array([3.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("lone", None)]
    probabilities = [0.0, 0.5, 0.99, 1.0]
    expected = [
        (name, p, float(np.quantile(values, p)))
        for name, values in groups.items()
        for p in probabilities
    ]
    actual_df = exact_quantiles(
        materialize(create_df(spark, rows, "chain string, x double")),
        "chain",
        "x",
        probabilities,
    )
    assert_same_rows(actual_df, expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "count, flagged", [(1, 0), (2, 1), (101, 1), (102, 2), (250, 3), (301, 3)]
)
def test_top_one_percent_is_labelled_as_outliers(spark, count, flagged):
    scores = materialize(
        spark.range(count).selectExpr("'a' AS chain", "double(id * id) AS score")
    )
    labelled_df = label_outliers(
        scores.df, thresholds(scores, "chain", "score"), "chain", "score"
    )
    assert labelled_df.where("label = -1").count() == flagged


@pytest.mark.parametrize("contamination", [0, -0.1, 0.6])
def test_rejects_out_of_range_contamination(contamination):
    with pytest.raises(ValueError, match="contamination"):
        inlier_fraction(contamination)


def test_principal_components_without_variance_are_zero(spark):
    projected_df = pca.pca_project(
        create_vectors_df(spark, line=[[-1, 1], [0, 0], [1, -1]], flat=[[0, 0], [0, 0]])
    )
    np.testing.assert_allclose(
        collect_column(projected_df, "pc1"), [-(2**0.5), 0, 2**0.5, 0, 0], atol=1e-12
    )
    assert not collect_column(projected_df, "pc2").any()


def test_local_outlier_factors_match_hand_computed_values(spark):
    lof_df = local_outlier_factors(
        create_vectors_df(spark, line=[0, 1, 3, 7, 20], lone=[5], equal=[2] * 6), k=2
    )
    np.testing.assert_allclose(
        collect_column(lof_df, "lof"),
        [0.916667, 1.2, 0.916667, 1.833333, 4.5] + [1] * 7,
        atol=1e-6,
    )


def test_weighted_neighbourhoods_keep_middle_neighbour_of_each_stride(spark):
    points = materialize(
        create_vectors_df(spark, a=[0, 1, 2, 3, 4, 9, 9, 9, 9, 9, 9], b=[0, 1, 2])
    )
    actual_df = weighted_neighbourhoods(points, "chain", k=8, stride=3).where(
        "id IN (0, 11)"
    )
    assert_same_rows(
        actual_df,
        [
            (0, 9.0, [2, 4, 7], [2.0, 4.0, 9.0], [3, 1, 4]),
            (11, 2.0, [12, 13], [1.0, 2.0], [1, 1]),
        ],
    )


def generate_points_with_duplicates():
    """Generate points: a third duplicates, a sixth near-duplicates, one extreme outlier and the rest heavy-tailed."""
    rng = np.random.default_rng(0)
    subsets = [
        generate_heavy_tailed_points(1500),
        np.ones((1000, 4)),
        rng.random((500, 4)) * 1e-9,
        [[1e9, 0, 0, 0]],
    ]
    return rng.permutation(np.vstack(subsets))


@pytest.mark.parametrize(
    "strategy, k", [("spark", 5), ("spark", 150), ("large_scale", 20)]
)
def test_nearest_neighbours_match_brute_force_across_cells(
    spark, request, unusual_session, strategy, k
):
    request.getfixturevalue(strategy)
    points = generate_points_with_duplicates()
    rows = (
        nearest_neighbours(
            materialize(create_vectors_df(spark, a=points)), "chain", k, cell_rows=100
        )
        .orderBy("id")
        .collect()
    )
    sorted_neighbours = [
        [neighbour for _, neighbour in sorted(zip(row.distances, row.neighbours))]
        for row in rows
    ]
    assert sorted_neighbours == brute_force.find_nearest_neighbors(points, k)


@pytest.mark.parametrize("slack", [0.0, APPROXIMATE_SLACK])
def test_nearest_neighbours_are_independent_of_shuffle_partition_count(spark, slack):
    points = materialize(create_vectors_df(spark, a=generate_points_with_duplicates()))

    def collect_neighbours(num_partitions):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            neighbours_df = nearest_neighbours(
                points, "chain", 20, slack=slack, cell_rows=100
            )
            return neighbours_df.select("id", F.sort_array("neighbours")).collect()

    assert_same_rows(collect_neighbours(1), collect_neighbours(12))


@pytest.mark.parametrize("strategy", ["spark", "large_scale"])
def test_cell_size_is_bounded_regardless_of_task_row_limit(spark, request, strategy):
    request.getfixturevalue(strategy)
    points = materialize(
        create_vectors_df(
            spark,
            a=generate_points_with_duplicates(),
            b=generate_heavy_tailed_points(300),
        )
    )
    indexed_points, _ = index_points(points, F.lit(True), "chain", cell_rows=100)
    assert (
        indexed_points.df.groupBy("chain", "cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_default_approximate_lof_is_close_to_exact_for_most_points(spark):
    scaled_df = standardize(
        create_vectors_df(spark, a=generate_heavy_tailed_points(12000, width=8))
    )
    exact_lof = collect_column(local_outlier_factors(scaled_df), "lof")
    approx_lof = collect_column(
        local_outlier_factors(
            scaled_df, slack=APPROXIMATE_SLACK, stride=APPROXIMATE_STRIDE
        ),
        "lof",
    )
    assert 0.95 < np.mean(
        np.abs(approx_lof / exact_lof - 1) < 0.1
    ) and not np.array_equal(exact_lof, approx_lof)
    assert (
        np.mean(
            approx_lof[exact_lof > np.quantile(exact_lof, 0.99)]
            > np.quantile(approx_lof, 0.99)
        )
        > 0.8
    )


def test_approximate_neighbours_are_independent_of_other_chains(spark):
    def collect_neighbours(**other_chains):
        points = materialize(
            create_vectors_df(
                spark, a=generate_heavy_tailed_points(900), **other_chains
            )
        )
        neighbours_df = nearest_neighbours(
            points, "chain", 20, slack=APPROXIMATE_SLACK, cell_rows=64
        )
        return (
            neighbours_df.where("id < 900")
            .select("id", F.sort_array("neighbours"))
            .collect()
        )

    with changed_settings(spark, {TASK_ROWS_KEY: 1000}):
        assert_same_rows(
            collect_neighbours(),
            collect_neighbours(b=generate_heavy_tailed_points(3000)),
        )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STEPS", 1)
    monkeypatch.setattr(clusters, "CORESET_ROWS", 20)
    with pytest.raises(RuntimeError, match="settled"):
        clusters.cluster_addresses(
            standardize(create_vectors_df(spark, a=generate_heavy_tailed_points(2000))),
            k=4,
            width=4,
        )


def test_clustering_recovers_from_unrepresentative_coreset(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CORESET_ROWS", 30)
    low_cardinality_points = [[0, 0, 0, 0]] * 50 + [[1, 0, 0, 0]] * 3
    imbalanced_points = (
        [[0, 0, 0, 0]] * 900 + [[9, 0, 0, 0]] * 900 + [[0.1, 0, 0, 0], [0.2, 0, 0, 0]]
    )
    points = generate_heavy_tailed_points(2000)
    clustered_df = clusters.cluster_addresses(
        standardize(
            create_vectors_df(
                spark, a=points, few=low_cardinality_points, rare=imbalanced_points
            )
        ),
        k=4,
        width=4,
    )
    assert_same_rows(
        clustered_df.groupBy("chain").agg(F.count_distinct("cluster_id")),
        [("a", 4), ("few", 2), ("rare", 4)],
    )
    z = brute_force.z_scores(points)
    cluster_ids = collect_column(clustered_df.where("chain = 'a'"), "cluster_id")
    distances = np.linalg.norm(
        z[:, None] - [z[cluster_ids == i].mean(axis=0) for i in range(4)], axis=2
    )
    np.testing.assert_allclose(
        collect_column(clustered_df.where("chain = 'a'"), "distance"),
        distances[np.arange(len(z)), cluster_ids],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
