"""Test detection jobs on the sample tables against brute-force reference implementations and each other."""

import csv
import math

import numpy as np
import pandas as pd
import pytest

from chainsieve.plans import (
    detection,
    end_to_end,
    estimates,
    saved_detectors,
    watchlists,
)
from chainsieve.plans.detection_sql import LOCAL_OUTLIER_FACTORS, POINTS
from chainsieve.plans.features_sql import (
    TOKEN_TRANSFER_FEATURES,
    build_non_null_features_sql,
)
from chainsieve.schemas import FEATURES
from chainsieve.sources.watchlists import load_watchlists
from tests import brute_force
from tests.awkward_tables import build_edge_case_tables
from tests.support import START, assert_same_rows, run_sql, transaction, write_tables

KEYS = ["chain", "user_address"]


@pytest.fixture(scope="module")
def points(sample_dir) -> pd.DataFrame:
    return run_sql(POINTS, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def scored(spark, sample_dir, points) -> pd.DataFrame:
    return joined(points, detection.isolation_forest_scores(spark, sample_dir))


def joined(expected: pd.DataFrame, result_df, join_keys=KEYS) -> pd.DataFrame:
    actual = result_df.toPandas()
    merged = expected.merge(
        actual, on=join_keys, validate="one_to_one", suffixes=("_expected", "")
    )
    assert len(merged) == len(expected) == len(actual)
    return merged


def get_outlier_keys(scored: pd.DataFrame) -> set[tuple]:
    return set(scored.loc[scored.label == -1, KEYS].itertuples(index=False, name=None))


def test_scores_match_reference_isolation_forest(scored):
    for _, group in scored.groupby("chain"):
        expected = brute_force.isolation_forest_scores(np.stack(group.z), trees=600)
        assert np.abs(group.score - expected).mean() < 0.02
        assert np.abs(group.score - expected).max() < 0.1
        assert (expected[group.label == -1] > np.quantile(expected, 0.95)).all()
        assert (
            (group.label == -1) == (group.score > np.quantile(group.score, 0.99))
        ).all()


def test_scores_are_independent_of_row_order_and_execution_strategy(
    spark, awkward_dir, tmp_path, request
):
    expected = detection.isolation_forest_scores(spark, awkward_dir).collect()
    request.getfixturevalue("large_scale")
    request.getfixturevalue("unusual_session")
    reversed_dir = write_tables(
        tmp_path,
        block_transactions=build_edge_case_tables()["block_transactions"][::-1],
    )
    assert_same_rows(
        detection.isolation_forest_scores(spark, reversed_dir), expected, tolerance=0
    )
    assert [(row.score, row.label) for row in expected if row.chain == "lone"] == [
        (0.5, 1)
    ]


def test_clusters_are_independent_of_row_order_and_execution_strategy(
    spark, awkward_dir, tmp_path, request
):
    expected = detection.address_clusters(spark, awkward_dir).collect()
    request.getfixturevalue("large_scale")
    request.getfixturevalue("unusual_session")
    reversed_dir = write_tables(
        tmp_path,
        block_transactions=build_edge_case_tables()["block_transactions"][::-1],
    )
    assert_same_rows(detection.address_clusters(spark, reversed_dir), expected)
    assert [row[2:] for row in expected if row.chain == "lone"] == [(0, 1, 0.0)]


@pytest.mark.parametrize(
    "job",
    [
        detection.detect_outliers,
        detection.outlier_score_attribution,
        detection.token_transfer_outliers,
        detection.contamination_sweep,
        detection.detector_agreement,
        saved_detectors.score_with_saved_model,
        estimates.approx_outlier_labels,
        watchlists.refresh_watchlist,
        end_to_end.extract_detect_and_screen,
    ],
)
def test_large_scale_strategies_produce_same_result(spark, awkward_dir, request, job):
    expected = job(spark, awkward_dir).collect()
    assert expected
    request.getfixturevalue("large_scale")
    assert_same_rows(job(spark, awkward_dir), expected)


def test_saved_nodes_form_valid_trees_and_reproduce_scores(spark, sample_dir, scored):
    node_rows = saved_detectors.isolation_forest_fit(spark, sample_dir).collect()
    nodes = {(row.chain, row.tree, row.node): row for row in node_rows}
    assert len(nodes) == len(node_rows)
    for chain, group in scored.groupby("chain"):
        z = np.stack(group.z)
        path_lengths = np.zeros(len(group))
        sample_size = min(256, len(group))
        stack = [(nodes[chain, tree, 1], np.arange(len(group))) for tree in range(100)]
        assert {node.sample_rows for node, _ in stack} == {sample_size}
        while stack:
            node, row_indices = stack.pop()
            assert node.depth == int(math.log2(node.node)) <= 8
            assert 1 <= node.sample_rows <= len(row_indices)
            if node.feature is None:
                assert node.cut is None
                path_lengths[
                    row_indices
                ] += node.depth + brute_force.average_path_length(node.sample_rows)
                continue
            left, right = (
                nodes[chain, node.tree, 2 * node.node + side] for side in (0, 1)
            )
            assert left.sample_rows + right.sample_rows == node.sample_rows
            left_mask = z[row_indices, FEATURES.index(node.feature)] <= node.cut
            stack += [(left, row_indices[left_mask]), (right, row_indices[~left_mask])]
        np.testing.assert_allclose(
            group.score,
            2 ** (-path_lengths / 100 / brute_force.average_path_length(sample_size)),
        )


def test_outlier_files_contain_flagged_addresses_with_unscaled_features(
    spark, sample_dir, scored, tmp_path
):
    expected = [
        (row.chain, row.user_address, *row.x)
        for row in scored[scored.label == -1].itertuples()
    ]
    actual = detection.detect_outliers(spark, sample_dir, str(tmp_path)).collect()
    assert_same_rows([(*row[:2], *map(float, row[2:])) for row in actual], expected)
    with open(tmp_path / "outliers" / "watchlist_fantom.csv", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["user_address", *FEATURES]
    assert {row[0] for row in rows} == {
        address for chain, address in get_outlier_keys(scored) if chain == "fantom"
    }


def test_outlier_counts_are_one_percent_of_addresses(spark, sample_dir, scored):
    counts = {
        chain: (len(group), math.ceil((len(group) - 1) / 100))
        for chain, group in scored.groupby("chain")
    }
    expected = [
        (chain, total, total - flagged, flagged)
        for chain, (total, flagged) in counts.items()
    ]
    assert_same_rows(detection.outlier_counts(spark, sample_dir), expected)


def test_pca_projection_and_components_match_svd(spark, sample_dir, scored):
    projected = joined(scored, detection.outlier_projection(spark, sample_dir))
    components = (
        detection.pca_components(spark, sample_dir)
        .toPandas()
        .set_index(["chain", "component", "feature"])
    )
    assert (projected.label == projected.label_expected).all()
    for chain, group in projected.groupby("chain"):
        _, singular_values, principal_axes = np.linalg.svd(
            np.stack(group.z), full_matrices=False
        )
        for pc, loadings in enumerate(principal_axes[:2], 1):
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            actual = components.loc[[(chain, pc, feature) for feature in FEATURES]]
            np.testing.assert_allclose(actual.loading, loadings, atol=1e-10)
            np.testing.assert_allclose(
                actual.variance_ratio,
                singular_values[pc - 1] ** 2 / (singular_values**2).sum(),
            )
            np.testing.assert_allclose(
                group[f"pc{pc}"], np.stack(group.z) @ loadings, atol=1e-10
            )


def test_feature_contributions_sum_to_outlier_score(spark, sample_dir, scored):
    attributions = (
        detection.outlier_score_attribution(spark, sample_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert set(attributions.groupby(KEYS).groups) == get_outlier_keys(scored)
    for key, group in attributions.groupby(KEYS):
        assert sorted(group.feature) == sorted(FEATURES)
        assert group.share.is_monotonic_decreasing and (group.share >= 0).all()
        assert group.contribution.sum() == pytest.approx(
            scored.set_index(KEYS).score[key]
        )


def test_fits_separate_detector_per_token(spark, tiny_dir):
    features = run_sql(TOKEN_TRANSFER_FEATURES, tiny_dir).to_pandas()
    actual = joined(
        features,
        detection.token_transfer_outliers(spark, tiny_dir),
        ["contract_address", "user_address"],
    )
    for _, group in actual.groupby("contract_address"):
        expected = brute_force.isolation_forest_scores(
            brute_force.z_scores(group[list(FEATURES)].to_numpy(float)), trees=400
        )
        assert np.abs(group.score - expected).max() < 0.12
        assert (group.addresses == len(group)).all()
        assert (
            (group.label == -1) == (group.score > np.quantile(group.score, 0.99))
        ).all()


def test_clusters_converge_with_low_inertia_and_are_ordered_by_size(
    spark, sample_dir, points
):
    for _, group in joined(
        points, detection.address_clusters(spark, sample_dir)
    ).groupby("chain"):
        z, cluster_ids = np.stack(group.z), group.cluster_id.to_numpy()
        sort_keys = [
            (-len(rows), rows.user_address.min())
            for _, rows in group.groupby("cluster_id")
        ]
        assert len(sort_keys) == 8 and sort_keys == sorted(sort_keys)
        assert (group.cluster_size == np.bincount(cluster_ids)[cluster_ids]).all()
        distances = np.linalg.norm(
            z[:, None] - [z[cluster_ids == i].mean(axis=0) for i in range(8)], axis=2
        )
        np.testing.assert_allclose(
            group.distance, distances[np.arange(len(z)), cluster_ids], atol=1e-9
        )
        assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
        assert (group.distance**2).sum() <= 1.3 * brute_force.best_k_means_cost(z, 8)


def test_detector_agreement_includes_outliers_from_either_detector(
    spark, sample_dir, scored
):
    merged = scored.merge(
        run_sql(LOCAL_OUTLIER_FACTORS, sample_dir).to_pandas(),
        on=KEYS,
        suffixes=("", "_lof"),
    )
    rows = [
        (
            row.chain,
            row.user_address,
            row.score,
            row.lof,
            row.label < 0,
            row.label_lof < 0,
        )
        for row in merged.itertuples()
    ]
    assert_same_rows(
        detection.detector_agreement(spark, sample_dir),
        [row for row in rows if any(row[-2:])],
    )


def test_approx_lof_is_within_tolerance_on_every_chain(spark, awkward_dir):
    exact_lof = run_sql(LOCAL_OUTLIER_FACTORS, awkward_dir).to_pandas()
    for _, group in joined(
        exact_lof, estimates.approx_local_outlier_factor(spark, awkward_dir)
    ).groupby("chain"):
        assert (np.abs(group.lof / group.lof_expected - 1) < 0.1).mean() >= 0.95
        assert (group.label == group.label_expected).mean() >= 0.99


def test_edge_case_projections_are_centred_and_uncorrelated(
    spark, awkward_dir, large_scale, unusual_session
):
    for _, group in (
        detection.outlier_projection(spark, awkward_dir).toPandas().groupby("chain")
    ):
        np.testing.assert_allclose(
            [group.pc1.mean(), group.pc2.mean(), (group.pc1 * group.pc2).mean()],
            0,
            atol=1e-9,
        )
        assert (group.pc1**2).sum() >= (group.pc2**2).sum()


def test_token_scores_are_independent_of_other_tokens(spark, awkward_dir, tmp_path):
    token_rows = [
        row
        for row in build_edge_case_tables()["token_transfers"]
        if row["contract_address"] == "token1"
    ]
    single_token_df = detection.token_transfer_outliers(
        spark, write_tables(tmp_path, token_transfers=token_rows[::-1])
    )
    full_run_df = detection.token_transfer_outliers(spark, awkward_dir).where(
        "contract_address = 'token1'"
    )
    assert_same_rows(single_token_df, full_run_df, tolerance=0)


def test_contamination_sweep_counts_flagged_addresses_and_their_transactions(
    spark, sample_dir, scored
):
    watchlist = run_sql("FROM watchlist", sample_dir).to_pandas()
    transactions = run_sql("FROM block_transactions", sample_dir).to_pandas()
    expected = []
    for chain, group in scored.groupby("chain"):
        rows = transactions[transactions.chain == chain]
        for per_mille in (1, 5, 10, 20, 50):
            threshold = float(np.quantile(group.score, (1000 - per_mille) / 1000))
            flagged = set(group.user_address[group.score > threshold])
            watchlist_hits = flagged & set(
                watchlist.user_address[watchlist.chain == chain]
            ) - {""}
            tx_count = rows[
                rows.from_address.isin(flagged) | rows.to_address.isin(flagged)
            ]._id.nunique()
            expected.append(
                (
                    chain,
                    per_mille,
                    len(group),
                    threshold,
                    len(flagged),
                    len(watchlist_hits),
                    tx_count,
                )
            )
    assert_same_rows(detection.contamination_sweep(spark, sample_dir), expected)


def test_approx_thresholds_are_within_rank_error_bounds(spark, sample_dir, scored):
    for _, group in joined(
        scored, estimates.approx_outlier_labels(spark, sample_dir)
    ).groupby("chain"):
        sorted_scores, (threshold,) = np.sort(group.score), set(group.threshold)
        assert (group.score == group.score_expected).all()
        assert (
            sorted_scores[math.floor(0.989 * len(group)) - 1]
            <= threshold
            <= sorted_scores[math.ceil(0.991 * len(group)) - 1]
        )
        assert ((group.label == -1) == (group.score > threshold)).all()


def test_saved_model_scores_later_period(spark, tmp_path):
    def make_period_rows(prefix: str, start: int) -> list[dict]:
        return [
            transaction(
                f"{prefix}{n}", f"a{n % 40}", f"a{n * n % 37}", str(n), start + 7 * n
            )
            for n in range(120)
        ]

    unseen_address_rows = [
        transaction(f"w{n}", "whale", f"b{n}", "1e30", 5000 + n // 2) for n in range(50)
    ]
    polygon_row = transaction("p", "a1", None, offset=5000, chain="polygon")
    rows = (
        make_period_rows("early", 0)
        + make_period_rows("late", 4980)
        + unseen_address_rows
        + [polygon_row, transaction("u", "x", "y", offset=None)]
    )
    data_dir = write_tables(tmp_path / "both", block_transactions=rows)
    predictions_df = saved_detectors.score_with_saved_model(
        spark, data_dir, str(tmp_path / "model"), START + 4000
    )

    train_df = detection.isolation_forest_scores(
        spark, write_tables(tmp_path / "early", block_transactions=rows[:120])
    )
    assert_same_rows(
        predictions_df.where("seen_in_training").select(train_df.columns), train_df
    )
    unseen = {
        (row.chain, row.user_address): row
        for row in predictions_df.where("NOT seen_in_training").collect()
    }
    assert len(unseen) == 52
    assert unseen["polygon", "a1"][3:] == (None, None, None)
    train_features, test_features = (
        run_sql(
            build_non_null_features_sql(
                f"(FROM block_transactions WHERE block_timestamp {op} {START + 4000})"
            ),
            data_dir,
        )
        .to_pandas()
        .set_index(KEYS)
        for op in ("<", ">=")
    )
    (expected,) = brute_force.isolation_forest_scores(
        test_features.loc[[("ethereum", "whale")]].to_numpy(),
        500,
        train_features.to_numpy(),
    )
    assert unseen["ethereum", "whale"].score == pytest.approx(expected, abs=0.05)
    assert unseen["ethereum", "whale"].threshold == pytest.approx(
        np.quantile(train_df.toPandas().score, 0.99)
    )


def test_refresh_logs_changes_and_replaces_watchlists(spark, tmp_path):
    rows = [transaction(f"t{n}", f"a{n}", "hub", "5") for n in range(30)]
    old_watchlist = [
        ("a1", "ethereum"),
        ("a1", "ethereum"),
        ("", "ethereum"),
        (None, "ethereum"),
        ("idle", "fantom"),
    ]
    data_dir = write_tables(
        tmp_path / "data", block_transactions=rows, watchlist=old_watchlist
    )
    output_dir = str(tmp_path / "out")
    changes = [
        ("ethereum", "a1", True, "removed"),
        ("ethereum", "hub", False, "added"),
        ("fantom", "idle", True, "kept"),
    ]
    for run_id in (None, 1):
        assert_same_rows(
            watchlists.refresh_watchlist(spark, data_dir, output_dir, run_id), changes
        )
        assert_same_rows(
            load_watchlists(spark, f"{output_dir}/lists"),
            [("ethereum", "hub"), ("fantom", "idle")],
        )
    unchanged = [("ethereum", "hub", True, "kept"), ("fantom", "idle", True, "kept")]
    assert_same_rows(
        watchlists.refresh_watchlist(spark, data_dir, output_dir), unchanged
    )
