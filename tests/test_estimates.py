"""Test sketches against exact counts, using inputs large enough to put them in estimation mode."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainsieve.operators import sketches
from chainsieve.operators.transactions import explode_legs
from chainsieve.plans import estimates
from chainsieve.plans.features_sql import build_non_null_features_sql
from chainsieve.plans.shared_sql import transaction_legs_sql, epoch_to_timestamp
from chainsieve.schemas import FEATURES
from tests.support import START, assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def busy(spark):
    """Build transactions with a skewed receiver distribution.

    A third of the rows go to one hub address, and another third to addresses that each receive around 0.5% of rows.
    """
    return spark.range(0, 240_000, 1, 3).selectExpr(
        "'ethereum' AS chain",
        "string(pmod(hash(id), 150000)) AS from_address",
        """CASE id % 3 WHEN 0 THEN 'hub' WHEN 1 THEN 'shop' || int(sqrt(pmod(hash(id, 1), 10000)))
           ELSE string(id) END AS to_address""",
        f"{START} + id * 3 AS block_timestamp",
    )


def count_active_addresses(legs) -> dict:
    """Return exact daily and trailing seven-day distinct address counts, keyed by (chain, day)."""
    daily_addresses = {
        key: set(group.user_address.dropna())
        for key, group in legs.groupby(["chain", "day"])
    }
    weekly_addresses = {
        (chain, day): set().union(
            *(
                daily_addresses.get((chain, day - timedelta(lag)), ())
                for lag in range(7)
            )
        )
        for chain, day in daily_addresses
    }
    return {
        key: (len(daily_addresses[key]), len(weekly_addresses[key]))
        for key in daily_addresses
    }


def test_low_cardinality_degrees_are_exact(spark, awkward_dir):
    exact_sql = f"""
        SELECT chain, user_address, user_unique_in_degree AS unique_in, user_unique_out_degree AS unique_out
        FROM ({build_non_null_features_sql("block_transactions")})"""
    assert_matches_sql(
        estimates.approx_unique_degrees(spark, awkward_dir), exact_sql, awkward_dir
    )


def test_high_cardinality_degree_is_within_tolerance_and_ignores_duplicates_and_order(
    busy,
):
    hub_df = busy.where("to_address = 'hub'")
    baseline, with_duplicates = (
        sketches.estimate_unique_degrees(df).where("user_address = 'hub'").first()
        for df in (hub_df, hub_df.union(hub_df).repartition(5))
    )
    assert baseline == with_duplicates and baseline.unique_out == 0
    assert baseline.unique_in == pytest.approx(
        hub_df.select("from_address").distinct().count(), rel=0.05
    )


def test_low_cardinality_active_address_counts_are_exact(spark, awkward_dir):
    legs_sql = f"""
        SELECT chain, {epoch_to_timestamp("block_timestamp")}::DATE AS day, user_address
        FROM ({transaction_legs_sql("block_transactions")})"""
    expected = count_active_addresses(run_sql(legs_sql, awkward_dir).to_pandas())
    assert_same_rows(
        estimates.approx_active_addresses(spark, awkward_dir),
        [(*key, *expected[key]) for key in expected],
    )


def test_high_cardinality_active_address_counts_are_within_tolerance_and_ignore_duplicates(
    busy,
):
    day = F.date_from_unix_date((F.col("block_timestamp") / 86400).cast("int")).alias(
        "day"
    )
    expected = count_active_addresses(
        explode_legs(busy, "chain", day).toArrow().to_pandas()
    )
    baseline, with_duplicates = (
        sketches.estimate_active_addresses(
            sketches.build_daily_address_sketches(df)
        ).collect()
        for df in (busy, busy.union(busy).repartition(5))
    )
    assert_same_rows(baseline, with_duplicates)
    assert {row[:2]: row[2:] for row in baseline} == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_heavy_hitter_estimates_are_within_error_bounds(busy):
    exact_counts = dict(busy.groupBy("to_address").count().where("count > 1").collect())
    total = busy.count()
    actual = sketches.estimate_busiest_addresses(busy).collect()
    assert {(row.direction, row.total_rows) for row in actual} == {("in", total)}
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= {row.user_address for row in actual}
    for row in actual:
        assert exact_counts[row.user_address] >= 0.004 * total
        assert abs(row.estimated_rows - exact_counts[row.user_address]) <= 0.001 * total


def test_approx_feature_quantiles_are_within_rank_error_bounds(spark, sample_dir):
    features_by_chain = dict(
        list(
            run_sql(build_non_null_features_sql("block_transactions"), sample_dir)
            .to_pandas()
            .groupby("chain")
        )
    )
    actual = estimates.approx_feature_quantiles(spark, sample_dir).collect()
    assert (
        len(actual)
        == len({row[:3] for row in actual})
        == len(features_by_chain) * len(FEATURES) * 6
    )
    for row in actual:
        values = np.sort(features_by_chain[row.chain][row.feature])
        rank_bounds = [
            math.floor((row.per_mille - 1) * len(values) / 1000),
            math.ceil((row.per_mille + 1) * len(values) / 1000),
        ]
        low, high = values[np.clip(rank_bounds, 1, len(values)) - 1]
        assert row.addresses == len(values) and low * (
            1 - 1e-9
        ) <= row.estimate <= high * (1 + 1e-9)
