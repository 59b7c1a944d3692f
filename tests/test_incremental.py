"""Tests for incremental merges: late-arriving rows, replayed batches and interrupted runs."""

import json

import pytest

from chainsieve.operators import features
from chainsieve.plans import features as feature_jobs
from chainsieve.plans import detection, features_sql, incremental
from chainsieve.sources.files import Folder
from chainsieve.sources.tables import read_table
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    transaction,
    write_tables,
)


def test_transaction_merge_accepts_late_rows_and_deduplicates(spark, tmp_path):
    first_row = transaction("t", "a", "", offset=90000)
    late_row = transaction("late", "a", "b")
    batches = [
        [
            first_row,
            first_row,
            transaction("old", "a", "b", offset=-1),
            transaction("untimed", "a", "b", offset=None),
        ],
        [],
        [
            late_row,
            first_row,
            {**first_row, "chain": "polygon"},
            {**first_row, "chain": ""},
        ],
        [late_row, {**first_row, "chain": ""}],
    ]
    for batch_index, rows in enumerate(batches):
        data_dir = write_tables(
            tmp_path / f"delivery{batch_index}", block_transactions=rows
        )
        merged_df = incremental.merge_transactions(
            spark, data_dir, str(tmp_path / "out"), f"day/{batch_index}"
        )
    expected = [(chain, "t", "", "2023-10-11") for chain in ("ethereum", "polygon", "")]
    actual_df = merged_df.selectExpr("chain", "_id", "to_address", "string(block_date)")
    assert_same_rows(actual_df, [*expected, ("ethereum", "late", "b", "2023-10-10")])
    assert len(Folder(spark, str(tmp_path / "out")).names()) == len(batches)


@pytest.mark.parametrize("strategy", ["spark", "large_scale"])
def test_incremental_features_match_full_recompute(
    spark, awkward_dir, tmp_path, request, strategy
):
    request.getfixturevalue(strategy)
    rows = build_edge_case_tables()["block_transactions"]
    for batch_index in (2, 0, 2, 1):
        data_dir = write_tables(
            tmp_path / f"delivery{batch_index}", block_transactions=rows[batch_index::3]
        )
        merged_df = incremental.merge_features(
            spark, data_dir, str(tmp_path / "out"), f"delivery {batch_index}"
        )
    assert_matches_sql(merged_df, features_sql.ADDRESS_FEATURES, awkward_dir)


def test_late_row_reduces_max_gap_after_interrupted_merge_is_retried(
    spark, tmp_path, monkeypatch
):
    def create_batch_df(*offsets):
        return create_df(
            spark,
            [transaction(f"t{offset}", "a", "b", "600", offset) for offset in offsets],
            "block_transactions",
        )

    def interrupt(*_):
        raise InterruptedError

    def get_out_velocity() -> float:
        return table.read().where("user_address = 'a'").first().out_velocity

    table = incremental.FeatureTable(spark, str(tmp_path))
    table.merge(create_batch_df(0, 1000), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(features, "assemble_features", interrupt)
        table.merge(create_batch_df(400), "late")
    assert get_out_velocity() == 1200 / 1000
    table.merge(create_batch_df(400), "late")
    assert get_out_velocity() == 1800 / 600


def test_merged_stddev_is_correct_when_squares_overflow(spark, tmp_path):
    table = incremental.FeatureTable(spark, str(tmp_path))
    for amount in ("1e308", "1.6e308"):
        table.merge(
            create_df(
                spark, [transaction("t", "a", "a", amount)], "block_transactions"
            ),
            amount,
        )
    assert_same_rows(
        table.read().select("user_mean_out", "user_stddev_out"),
        [(1.3e308, 0.18**0.5 * 1e308)],
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_wallet_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, order
):
    def make_dump(dump_id, dumped_at, **document):
        return (dump_id, dumped_at, json.dumps(document))

    wallets = [
        {
            "_id": wallet_id,
            "address": "old",
            "balance_in_usd": 1.0,
            "balance_change_logs": {},
        }
        for wallet_id in "ab"
    ]
    batches = [
        [
            make_dump(
                1, 20, _id="a", balanceInUSD="12.5", balanceChangeLogs={"1": None}
            ),
            make_dump(2, 20, _id="c"),
            (3, 20, "{"),
        ],
        [
            make_dump(4, 10, _id="a", address="stale"),
            make_dump(5, 20, _id="c", balanceInUSD=3),
            make_dump(6, 30, _id=7),
        ],
    ]
    for run, batch_index in enumerate(order):
        data_dir = write_tables(
            tmp_path / f"run{run}",
            wallets=wallets,
            wallet_documents=batches[batch_index],
        )
        merged_df = incremental.merge_wallet_dumps(
            spark, data_dir, str(tmp_path / "out"), f"run {run}", full_load=True
        )
    expected = [
        ("a", None, None, None, 1, "updated", 1),
        ("b", None, "old", 1.0, 0, "kept", None),
        ("c", None, None, 3.0, None, "inserted", 5),
    ]
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        incremental.WalletTable(spark, str(tmp_path / "out"))
        .quarantine()
        .select("dump_id"),
        [(3,), (6,)],
    )


@pytest.mark.parametrize("runs", [[[1, 2, 3, 4, 5]], [[1], [1, 2], [3, 4], [5], [2]]])
def test_watchlist_history_is_independent_of_snapshot_batching(spark, tmp_path, runs):
    addresses_by_date = {
        1: ["a", "b", "b"],
        2: ["a"],
        3: ["a", "b"],
        4: [None, ""],
        5: ["a"],
    }
    for run, dates in enumerate(runs):
        rows = [
            (address, "ethereum", date)
            for date in dates
            for address in addresses_by_date[date]
        ] + [("a", "fantom", 1)]
        data_dir = write_tables(tmp_path / f"run{run}", watchlist_editions=rows)
        history_df = incremental.merge_watchlist_editions(
            spark, data_dir, str(tmp_path / "out"), f"run {run}"
        )
    expected_periods = [
        ("a", 1, 4, 3),
        ("a", 5, None, 1),
        ("b", 1, 2, 1),
        ("b", 3, 4, 1),
    ]
    assert_same_rows(
        history_df,
        [("ethereum", *period) for period in expected_periods]
        + [("fantom", "a", 1, None, 1)],
    )


def test_watchlist_history_rejects_out_of_order_snapshot(spark, tmp_path):
    history = incremental.WatchlistHistory(spark, str(tmp_path))
    history.merge(
        create_df(spark, [("a", "ethereum", 5)], "watchlist_editions"), "first"
    )
    with pytest.raises(ValueError, match="older"):
        history.merge(
            create_df(spark, [("a", "ethereum", 3)], "watchlist_editions"), "second"
        )


def test_feature_files_are_rebuilt_from_raw_csv_files(spark, tmp_path):
    partition_dir = tmp_path / "raw" / "chain=polygon"
    partition_dir.mkdir(parents=True)
    header = "_id,block_number,block_timestamp,from_address,gas,gas_price,hash,to_address,value,receipt_status"
    # The line with an unclosed quote is synthetic test data.
    lines = [header, "t,1,100,a,,,,b,10,1", '"t,1', "", header, ",1,104,a,,,,,30,1"]
    (partition_dir / "export.csv").write_bytes("\r\n".join(lines).encode())
    rows = [
        transaction("t", "a", "b", "10", 100, "polygon"),
        transaction(None, "a", None, "30", 104, "polygon"),
    ]
    expected_df = features.address_features(
        read_table(
            spark, write_tables(tmp_path, block_transactions=rows), "block_transactions"
        )
    )
    for _ in range(2):
        assert_same_rows(
            feature_jobs.address_features_from_csv(
                spark, str(partition_dir.parent), str(tmp_path / "out")
            ),
            expected_df,
        )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "features_polygon.csv",
        "malformed_lines",
    ]
    assert detection.detect_outliers_in_csv(
        spark, str(tmp_path / "out"), str(tmp_path / "lists")
    ).isEmpty()
    assert [path.name for path in (tmp_path / "lists").iterdir()] == [
        "watchlist_polygon.csv"
    ]
