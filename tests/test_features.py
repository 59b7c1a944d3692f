"""Tests for address features and transaction gaps, using hand-computed and generated cases."""

import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chainsieve.operators.features import address_features, compute_minute_stats
from chainsieve.operators.gaps import compute_transaction_gaps
from chainsieve.plans import features_sql
from chainsieve.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    transaction,
    write_tables,
)

ADDRESS_STRATEGY = st.sampled_from(["a", "b", "c", "0", "", None])
TRANSACTIONS_STRATEGY = st.lists(
    st.builds(
        transaction,
        st.sampled_from(["t", "u", None]),
        ADDRESS_STRATEGY,
        ADDRESS_STRATEGY,
        st.sampled_from([None, "x", "0", "-2", "5", "7000000"]),
        st.none() | st.integers(-70, 130) | st.integers(-2 * 10**9, 10**6),
        st.sampled_from(["ethereum", "polygon"]),
    ),
    min_size=20,
    max_size=60,
)


def compute_features_by_address(spark, rows) -> dict:
    return {
        row.user_address: row
        for row in address_features(
            create_df(spark, rows, "block_transactions"), by=()
        ).collect()
    }


def test_features_match_hand_computed_values(spark):
    rows = [
        transaction("t1", "A", "B", "10", 100),
        transaction("t2", "A", "B", "30", 100),
        transaction("t3", "A", "C", "20", 110),
        transaction("t4", "A", None, "5", 150),
        transaction("t5", "A", "0", "15", 160),
        transaction("t6", "B", "C", "40", 130),
        transaction("t7", "C", "C", "0", 135),
        transaction("t8", "D", "A", None, 140),
        transaction(None, "D", "A", "8", 144),
    ]
    expected = [
        (
            "A",
            1,
            5,
            1,
            3,
            8,
            16,
            0,
            92.5**0.5,
            0.5,
            1.25,
            0.5,
            1.25,
            20,
            2,
            2,
            0.5,
            0.05,
        ),
        ("B", 2, 1, 1, 1, 20, 40, 200**0.5, 0, 2, 1, 2, 1, 0, 0, 0, 0, 0),
        ("C", 3, 1, 3, 1, 20, 0, 20, 0, 1, 1, 1, 1, 0, 3, 0, 0.15, 0),
        ("D", 0, 1, 0, 1, 0, 8, 0, 0, 0, 0.5, 0, 0.5, 0, 0, 2, 0, 0.5),
        ("0", 1, 0, 1, 0, 15, 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        (None, *[0] * 17),
    ]
    assert_same_rows(compute_features_by_address(spark, rows).values(), expected)


def test_stddev_is_exactly_zero_for_identical_amounts(spark):
    rows = [
        transaction(f"t{n}", "a", "b", "123456789123456789123", n * n)
        for n in range(50)
    ]
    assert compute_features_by_address(spark, rows)["a"].user_stddev_out == 0


def test_stddev_is_numerically_stable_for_large_amounts(spark):
    amounts = [10**15 + n % 3 for n in range(30)]
    rows = [
        transaction(f"t{n}", "a", "b", str(amount), 100 * n)
        for n, amount in enumerate(amounts)
    ]
    assert compute_features_by_address(spark, rows)[
        "a"
    ].user_stddev_out == pytest.approx(statistics.stdev(amounts))


@pytest.mark.parametrize(
    "amounts",
    [(1e160, 3e160), (1e308, 1e308), (1.7e308, 1e308, 5.0), (1e308, -1e308)],
    ids=str,
)
def test_mean_and_stddev_are_correct_when_sums_overflow(spark, amounts):
    rows = [
        transaction(f"t{n}", f"every {gap}", "b", str(amount), gap * n)
        for gap in (4, 100)
        for n, amount in enumerate(amounts)
    ]
    features_by_address = compute_features_by_address(spark, rows)
    for gap in (4, 100):
        sender = features_by_address[f"every {gap}"]
        mean = statistics.mean(amounts)
        expected = mean, statistics.stdev(amounts), mean / gap * len(amounts)
        assert (
            sender.user_mean_out,
            sender.user_stddev_out,
            sender.out_velocity,
        ) == pytest.approx(expected)


def test_hot_address_is_aggregated_to_one_row_per_minute(spark):
    rows = [
        transaction(f"t{n}", f"sender{n}", "hub", offset=n % 180) for n in range(3000)
    ]
    assert (
        compute_minute_stats(create_df(spark, rows, "block_transactions"))
        .where("user_address = 'hub'")
        .count()
        == 3
    )


@given(TRANSACTIONS_STRATEGY)
def test_features_match_reference_sql(spark, tmp_path_factory, rows):
    data_dir = write_tables(
        tmp_path_factory.mktemp("generated"), block_transactions=rows
    )
    actual_df = address_features(
        read_table(spark, data_dir, "block_transactions").repartition(3)
    )
    assert_matches_sql(actual_df, features_sql.ADDRESS_FEATURES, data_dir)


def test_hot_address_gaps_match_reference_sql_across_partitions(
    spark, awkward_dir, large_scale
):
    actual_df = compute_transaction_gaps(
        read_table(spark, awkward_dir, "block_transactions").repartition(7)
    )
    assert_matches_sql(actual_df, features_sql.TRANSACTION_GAPS, awkward_dir)
