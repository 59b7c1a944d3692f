"""Test reports and screening jobs on small inputs against hand-computed expected values."""

import math
from datetime import date

import pytest

from chainsieve.operators.detection.evaluation import compute_detection_metrics
from chainsieve.plans import (
    detection,
    features,
    graph,
    ingestion,
    screening,
    watchlists,
)
from chainsieve.session import changed_settings
from chainsieve.sources.versions import resolve_current_version
from tests.support import (
    START,
    assert_same_rows,
    create_df,
    make_request,
    transaction,
    write_tables,
)

FIRST_DAY = date(2023, 10, 10)
SECOND_DAY = date(2023, 10, 11)
CLEAN_ADDRESS = "0x" + "a" * 40
WATCHLIST_ROWS = [
    ("bad", "ethereum"),
    ("bad", "ethereum"),
    ("worse", "ethereum"),
    ("", "ethereum"),
    ("alien", "polygon"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. The watchlist defaults to `WATCHLIST_ROWS`."""
    return lambda job, watchlist=WATCHLIST_ROWS, **tables: job(
        spark, write_tables(tmp_path, watchlist=watchlist, **tables)
    )


def make_transfer(log_index, token, sender="a", receiver="b", value="1") -> tuple:
    return "hash", log_index, 1, START, token, sender, receiver, value


def test_transaction_quality_report(run):
    rows = [
        *[
            transaction(
                "copied", CLEAN_ADDRESS, CLEAN_ADDRESS, " 1e3 ", 86399, receipt_status=0
            )
        ]
        * 3,
        transaction("creation", CLEAN_ADDRESS, None, "0x10", receipt_status=None),
        transaction("to zero", None, "0", None),
        transaction("next day", CLEAN_ADDRESS, CLEAN_ADDRESS.upper(), "1e999", 86400),
        transaction("untimed", CLEAN_ADDRESS, CLEAN_ADDRESS, offset=None),
    ]
    expected = [
        (FIRST_DAY, 5, 2, 3, 1, 2, 1, 2),
        (SECOND_DAY, 1, 0, 0, 0, 0, 1, 1),
        (None, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        run(features.transaction_quality_report, block_transactions=rows).drop("chain"),
        expected,
    )


def test_counterparty_edges(run):
    rows = [
        *[transaction("t", "a", "b", "5", 9)] * 2,
        transaction("failed", "a", "b", "2", 1, receipt_status=0),
        transaction("back", "b", "a", "junk", None),
        transaction("self", "c", "c"),
        transaction("one way", "a", "c"),
        transaction("elsewhere", "c", "a", chain="polygon"),
        transaction("creation", "a", None),
    ]
    expected = [
        ("ethereum", "a", "b", 2, 7.0, START + 1, START + 9, True),
        ("ethereum", "b", "a", 1, None, None, None, True),
        ("ethereum", "c", "c", 1, 1.0, START, START, True),
        ("ethereum", "a", "c", 1, 1.0, START, START, False),
        ("polygon", "c", "a", 1, 1.0, START, START, False),
    ]
    assert_same_rows(
        run(features.counterparty_edges, block_transactions=rows), expected
    )


def test_address_net_flow(run):
    rows = [
        *[transaction("t", "a", "b", "100", gas_price="2", receipt_gas_used="3")] * 2,
        transaction(
            "failed",
            "a",
            "c",
            "50",
            gas_price="1",
            receipt_gas_used="4",
            receipt_status=0,
        ),
        transaction("self", "b", "b", "7", gas_price="9"),
    ]
    expected = [
        ("a", 0.0, 100.0, 10.0, -110.0),
        ("b", 107.0, 7.0, 0.0, 100.0),
        ("c", 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run(features.address_net_flow, block_transactions=rows).drop("chain"), expected
    )


def test_lending_wallet_activity(run):
    def make_event(_id, event_type, amount, pool, timestamp, wallet="w") -> dict:
        fields = {
            "event_type": event_type,
            "amount": amount,
            "contract_address": pool,
            "block_timestamp": timestamp,
        }
        return {"_id": _id, "wallet": wallet, **fields}

    rows = [
        *[make_event("1", "Borrow", 2.0, "p", 5)] * 2,
        make_event("2", "BORROW", 3.0, "q", 4),
        make_event("3", None, None, None, None),
    ]
    rows += [
        make_event("4", "borrow", math.inf, None, None),
        make_event("5", "BORROW", 9.0, "p", 1, wallet=None),
    ]
    expected = [
        ("w", None, "BORROW", 3, 2, 5.0, 3.0, 4, 5),
        ("w", None, None, 1, 0, None, None, None, None),
    ]
    assert_same_rows(
        run(features.lending_wallet_activity, lending_events=rows), expected
    )


def test_clean_address_features(run):
    rows = [
        *[transaction("t", " A ", "b", "10")] * 2,
        transaction("u", "a", "  ", "30", 4),
        transaction("failed", "a", "c", "99", 9, receipt_status=0),
        transaction("no receipt", "a", "c", "99", 9, receipt_status=None),
    ]
    expected = [
        (
            "a",
            0,
            2,
            0,
            1,
            0.0,
            20.0,
            0.0,
            200**0.5,
            0.0,
            1.0,
            0.0,
            1.0,
            30.0,
            0.0,
            10.0,
            0.0,
            2.5,
        ),
        (
            "b",
            1,
            0,
            1,
            0,
            10.0,
            0.0,
            0.0,
            0.0,
            1.0,
            0.0,
            1.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
        ),
    ]
    assert_same_rows(
        run(features.clean_address_features, block_transactions=rows).drop("chain"),
        expected,
    )


def test_screens_requests_against_point_in_time_watchlist(run):
    editions = [
        ("old", "ethereum", START + 10),
        ("new", "ethereum", START + 200_000),
        ("old", "polygon", START),
    ]
    cases = [
        ("old", 9),
        ("old", 10),
        ("new", 199_999),
        ("old", 199_999),
        ("old", 200_000),
        ("new", 200_000),
    ]
    rows = [
        make_request(i, "send", "bsc", address, offset=offset)
        for i, (address, offset) in enumerate(cases)
    ]
    actual = run(
        screening.screen_requests_as_of,
        screening_requests=[*rows, *rows, make_request(9, None, "bsc", "old")],
        watchlist_editions=editions,
    )
    expected = [
        (None, False),
        (10, True),
        (10, False),
        (10, True),
        (200_000, False),
        (200_000, True),
    ]
    assert_same_rows(
        actual,
        [
            (i, "ethereum", offset and START + offset, hit)
            for i, (offset, hit) in enumerate(expected)
        ],
    )


def test_token_transfer_alerts(run):
    tokens = [
        {
            "_id": "b",
            "address": "twice",
            "symbol": "LATER",
            "decimals": 0,
            "price": 9.0,
        },
        {
            "_id": "B",
            "address": "twice",
            "symbol": "FIRST",
            "decimals": 2,
            "price": 3.0,
        },
    ]
    rows = [
        *[make_transfer(0, "twice", "bad", "worse", "500")] * 2,
        make_transfer(1, "unknown", "a", "bad"),
    ]
    rows += [
        make_transfer(2, "twice", "bad", "b", "junk"),
        make_transfer(3, "twice", "bad", None),
        make_transfer(4, "twice", "alien"),
    ]
    expected = [
        (0, "in", "worse", "bad", "twice", "FIRST", 15.0),
        (0, "out", "bad", "worse", "twice", "FIRST", 15.0),
        (1, "out", "a", "bad", "unknown", None, None),
        (2, "in", "b", "bad", "twice", "FIRST", None),
    ]
    actual = run(screening.screen_token_transfers, token_transfers=rows, tokens=tokens)
    assert_same_rows(actual.drop("transaction_hash"), expected)


def test_screen_lending_events(run):
    parties = {
        "both": ("bad", "worse"),
        "wallet": ("bad", None),
        "user": ("a", "bad"),
        "neither": ("alien", ""),
    }
    rows = [
        {"_id": _id, "wallet": wallet, "user_address": user, "amount": 2.0}
        for _id, (wallet, user) in parties.items()
    ]
    actual = run(screening.screen_lending_events, lending_events=rows * 2)
    expected = [
        ("both", 2.0, True, True),
        ("wallet", 2.0, True, False),
        ("user", 2.0, False, True),
    ]
    assert_same_rows(
        actual.select("_id", "amount", "wallet_listed", "user_listed"), expected
    )


def test_screening_daily_report(run):
    rows = [
        *[make_request(1, "send", "ethereum", "bad")] * 2,
        make_request(2, "send", "Polygon", "bad", user=None),
        make_request(3, "send", "bsc", "worse", offset=86399),
        make_request(4, "send", "ethereum", "good", user="other"),
        make_request(5, "send", None, "bad"),
        make_request(6, "send", "polygon", "bad", offset=86400),
    ]
    expected = [
        (FIRST_DAY, "ethereum", 4, 2, 3, 1, 2),
        (FIRST_DAY, None, 1, 0, 0, 0, 0),
    ]
    actual = run(screening.screening_daily_report, screening_requests=rows)
    assert_same_rows(actual, [*expected, (SECOND_DAY, "polygon", 1, 0, 0, 0, 0)])


def test_screening_near_misses(run):
    cases = [
        ("bsc", " BAD "),
        ("arbitrum", "bad"),
        ("bsc", "bad"),
        ("bsc", " "),
        ("bsc", "\tbad"),
        (None, "BAD"),
    ]
    rows = [make_request(i, "send", *case) for i, case in enumerate(cases)]
    actual = run(
        screening.screening_near_misses,
        [*WATCHLIST_ROWS, ("Bad", "fantom")],
        screening_requests=rows * 2,
    )
    expected = [
        (0, "ethereum", " BAD ", "spelling"),
        (1, "arbitrum", "bad", "other_chain"),
    ]
    assert_same_rows(actual, [(*row, "ethereum,fantom") for row in expected])


def test_watchlist_exposure(run):
    rows = [
        *[transaction("in", "bad", "a", "5")] * 2,
        transaction("out", "a", "bad", "junk"),
        transaction("other", "worse", "a", "2"),
        transaction("self", "a", "a"),
        transaction("creation", "a", None),
        transaction("failed", "b", "bad", receipt_status=0),
        transaction("listed both", "bad", "worse"),
    ]
    actual = run(watchlists.watchlist_exposure, block_transactions=rows)
    assert_same_rows(actual, [("ethereum", "a", 2, 2, 7.0, 1, 0.0, 0.6)])


def test_watchlist_profiles(run):
    wallets = [
        {
            "_id": "2",
            "chain_id": "0x1",
            "address": "bad",
            "balance_in_usd": 9.0,
            "borrow_in_usd": 9.0,
        },
        {
            "_id": "10",
            "chain_id": "0x1",
            "address": "bad",
            "balance_in_usd": 1.0,
            "deposit_in_usd": 2.0,
        },
        {"_id": "3", "chain_id": "0x1", "address": "alien", "balance_in_usd": 7.0},
    ]
    contracts = [{"_id": "1", "chain_id": "0x89", "address": "alien", "name": "Pool"}]
    contracts.append({"_id": "2", "chain_id": "0x1", "address": "worse"})
    multichain = [{"_id": "1", "address": "alien", "balance_in_usd": 4.0}]
    expected = [
        ("ethereum", "bad", 1.0, 2.0, None, None, False, None),
        ("ethereum", "worse", None, None, None, None, True, None),
        ("polygon", "alien", None, None, None, 4.0, True, "Pool"),
    ]
    actual = run(
        watchlists.watchlist_profiles,
        wallets=wallets,
        smart_contracts=contracts,
        multichain_wallets=multichain,
    )
    assert_same_rows(actual, expected)


def test_watchlist_explanations(run):
    # Only one of the four addresses receives transactions, so its nonzero inbound features have a z-score of sqrt(3).
    rows = [transaction(sender, sender, "bad", "0", None) for sender in "abc"]
    actual = run(watchlists.watchlist_explanations, block_transactions=rows).drop(
        "chain"
    )
    top_features = [
        ("user_in_degree", 3.0, 3**0.5),
        ("user_out_degree", 0.0, -(3**0.5)),
        ("user_unique_in_degree", 3.0, 3**0.5),
    ]
    assert_same_rows(
        actual, [("bad", rank, *row) for rank, row in enumerate(top_features, start=1)]
    )


def test_cross_chain_watchlist_gaps(run):
    rows = [
        *[transaction("self", "bad", "bad", offset=5, chain="arbitrum")] * 2,
        transaction("failed", "a", "bad", offset=7, chain="arbitrum", receipt_status=0),
        transaction("untimed", "alien", "bad", offset=None),
        transaction("empty", "", "BAD", chain="polygon"),
    ]
    actual = run(
        watchlists.cross_chain_watchlist_gaps,
        [("bad", "fantom"), *WATCHLIST_ROWS],
        block_transactions=rows,
    )
    expected = [
        ("arbitrum", "bad", "ethereum,fantom", 2, START + 7),
        ("ethereum", "alien", "polygon", 1, None),
    ]
    assert_same_rows(actual, expected)


def test_risk_propagation_redistributes_risk_from_dangling_nodes(run):
    rows = [
        *[transaction("t", "bad", "a")] * 5,
        *(transaction(_id, "bad", "b", receipt_status=0) for _id in "uvw"),
    ]
    rows += [
        transaction("x", "upstream", "bad"),
        transaction("y", "bad", "0"),
        transaction("z", "a", "a", chain="fantom"),
    ]
    # The watchlisted address's risk r starts at 1 and becomes 1 - 0.85 * r on each iteration.
    seed_risk = (1 + 0.85**21) / 1.85
    risks = {
        "bad": seed_risk,
        "a": (1 - seed_risk) / 4,
        "b": (1 - seed_risk) * 3 / 4,
        "upstream": 0.0,
    }
    actual = run(graph.risk_propagation, block_transactions=rows)
    assert_same_rows(
        actual, [("fantom", "a", 0.0), *(("ethereum", *risk) for risk in risks.items())]
    )


def test_feature_correlations(run):
    # For a, b and c, the in-degrees are 0, 1, 2, the out-degrees are 2, 1, 0, and the mean inbound values are 0, 6, 3.
    rows = [
        transaction("t", "a", "b", "6"),
        transaction("u", "a", "c", "2"),
        transaction("v", "b", "c", "4"),
    ]
    actual = {
        (a, b): value
        for _, a, b, value in run(
            detection.feature_correlations, block_transactions=rows
        ).collect()
    }
    assert len(actual) == 136 and actual["user_in_degree", "balance"] is None
    assert actual["user_in_degree", "user_out_degree"] == pytest.approx(-1)
    assert actual["user_in_degree", "user_mean_in"] == pytest.approx(0.5)


def test_feature_drift(spark, tmp_path):
    rows = [
        transaction("t", "a", "b", "8", -1),
        transaction("u", "a", "b", "9", 0),
        transaction("v", "c", "d", "99", 0),
    ]
    data_dir = write_tables(
        tmp_path, block_transactions=[*rows, transaction("w", "a", "b", chain="fantom")]
    )
    actual = detection.feature_drift(spark, data_dir, split_at=START).where(
        "feature IN ('user_mean_in', 'user_in_degree')"
    )
    expected = [
        ("ethereum", "user_in_degree", 2, 4, 0.0),
        ("ethereum", "user_mean_in", 2, 4, 0.25),
    ]
    assert_same_rows(
        actual,
        expected
        + [("fantom", name, 0, 2, None) for name in ("user_in_degree", "user_mean_in")],
    )


def test_daily_alert_digests(run):
    rows = [
        *[transaction("t", "bad", "a")] * 3,
        transaction("u", "worse", "a"),
        transaction("v", "a", "worse", offset=86399),
    ]
    rows += [
        transaction("w", "a", "worse", offset=86400),
        transaction("x", "a", "bad", offset=86400),
    ]
    actual = run(screening.daily_alert_digests, block_transactions=rows).drop("chain")
    assert_same_rows(
        actual, [("a", FIRST_DAY, 2, 1, 2, "worse"), ("a", SECOND_DAY, 0, 2, 2, "bad")]
    )


def test_infer_csv_column_types(run):
    lines = [
        '1," +2 ",1.5,,0x1f,9223372036854775808,a,,,',
        "2,-3,4,,5,6,,,,",
        "too,short",
    ]
    actual = run(
        ingestion.infer_csv_column_types,
        transaction_lines=[(i, "fantom", line) for i, line in enumerate(lines)],
    )
    expected = [
        ("_id", 1, 2, 2, 2, "bigint"),
        ("block_number", 2, 2, 2, 2, "bigint"),
        ("block_timestamp", 3, 2, 1, 2, "double"),
        ("from_address", 4, 0, 0, 0, "string"),
        ("gas", 5, 2, 1, 1, "string"),
        ("gas_price", 6, 2, 1, 2, "double"),
    ]
    assert actual.count() == 10
    assert_same_rows(actual.where("column_position <= 6").drop("chain"), expected)


def test_wallet_document_fields(run):
    bodies = ['{"balanceInUSD": 1, "borrow_tokens": {"_id": 1}}'] * 2 + [
        '{"balanceInUSD": null}',
        "{}",
        "[]",
        "{",
    ]
    actual = run(
        ingestion.wallet_document_fields,
        wallet_documents=[(i, 0, body) for i, body in enumerate(bodies)],
    )
    expected = [
        ("balanceInUSD", "number", 2, 0.5, True),
        ("balanceInUSD", "null", 1, 0.25, True),
    ]
    assert_same_rows(actual, [*expected, ("borrow_tokens", "object", 2, 0.5, False)])


def test_enrich_transactions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        block_transactions=[
            transaction("t", "a", "pool", chain=chain, hash="hash")
            for chain in ("ethereum", "fantom")
        ]
        * 2,
        token_transfers=[
            *[make_transfer(0, "coin", value="500")] * 2,
            make_transfer(1, "unknown"),
            ("lost", 0, 1, 1, "coin"),
        ],
        lending_events=[
            {"_id": "e", "transaction_hash": "hash", "reserve": "coin", "amount": 2.0},
            {"_id": "no hash"},
        ],
        tokens=[
            {"_id": _id, "address": "coin", "decimals": 2, "price": price}
            for _id, price in (("1", 3.0), ("2", 9.0))
        ],
        smart_contracts=[
            {"_id": _id, "chain_id": "0x1", "address": "pool", "name": f"Pool {_id}"}
            for _id in "12"
        ],
    )
    expected = [
        ("ethereum", True, "Pool 1", 2, 15.0, 1, 6.0, 1),
        ("fantom", False, None, 0, None, 0, None, 0),
    ]
    assert_same_rows(
        features.enrich_transactions(spark, data_dir, data_dir).drop("_id", "hash"),
        expected,
    )
    for table_name, expected_key in [
        ("unmatched_transfers", "lost"),
        ("unmatched_events", "no hash"),
    ]:
        assert [
            row[0]
            for row in spark.read.parquet(
                resolve_current_version(spark, f"{data_dir}/{table_name}")
            ).collect()
        ] == [expected_key]


def test_address_triangles(run):
    # a, b and c form a cycle in both directions. The a-b-d triangle is not a cycle, and e has only a self-loop.
    edges = ["ab", "ab", "bc", "ca", "ba", "cb", "ac", "ad", "bd", "ee", "e0"]
    actual = run(
        graph.address_triangles,
        block_transactions=[transaction(edge, *edge) for edge in edges],
    )
    expected = [
        ("a", 3, 2, 1, 2 / 3),
        ("b", 3, 2, 1, 2 / 3),
        ("c", 2, 1, 1, 1.0),
        ("d", 2, 1, 0, 1.0),
    ]
    assert_same_rows(actual.drop("chain"), [*expected, ("e", 0, 0, 0, 0.0)])


def test_detection_metrics(spark):
    # For AUC, the watchlisted address with score 2 outranks two unlisted addresses and ties with one.
    # The one with score 4 outranks all four.
    predictions = [
        (0.0, 1, False),
        (1.0, 1, False),
        (2.0, 1, False),
        (2.0, 1, True),
        (3.0, -1, False),
        (4.0, -1, True),
    ]
    rows = [("a", "forest", *row) for row in predictions] + [
        ("b", "forest", 1.0, 1, False)
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = compute_detection_metrics(
            create_df(
                spark,
                rows,
                "chain string, detector string, score double, label int, is_listed boolean",
            )
        )
    assert_same_rows(
        actual.drop("detector"),
        [("a", 6, 2, 2, 1, 0.5, 0.5, 6.5 / 8), ("b", 1, 0, 0, 0, None, None, None)],
    )
