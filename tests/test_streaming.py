"""Tests comparing streaming jobs with batch results under restarts, replayed batches, late rows and duplicates."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chainsieve.operators.bursts import find_bursts, get_distinct_sends
from chainsieve.operators.joins import HotKeys
from chainsieve.plans import saved_detectors, screening_sql
from chainsieve.plans.features_sql import build_non_null_features_sql
from chainsieve.sources.tables import read_table
from chainsieve.sources.watchlists import replace_watchlists
from chainsieve.streaming import behaviour, ingestion, screening
from chainsieve.streaming.runner import Pace
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_request,
    transaction,
    write_rows,
)


class StreamingJobDirs:
    """Input and output directories for a streaming job under test."""

    def __init__(self, spark, root: Path):
        self.spark, self.root, self.files = spark, root, 0
        for name in ("block_transactions", "screening_requests"):
            (root / name).mkdir()
        self.transactions = str(root / "block_transactions")
        self.requests = str(root / "screening_requests")
        self.lists = str(root / "lists")
        self.output = str(root / "output")

    def land(self, table: str, rows: list) -> None:
        self.files += 1
        write_rows(self.root / table / f"{self.files}.parquet", table, rows)

    def set_list(self, *addresses: str) -> None:
        replace_watchlists(
            create_df(
                self.spark,
                [(address, "ethereum") for address in addresses],
                "watchlist",
            ),
            self.lists,
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.root / "output" / "progress" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def feed(self, job, batches: list[list], *inputs: str):
        """Restart the job for each batch of transactions, replaying the previous batch each time."""
        for rows in batches:
            self.land("block_transactions", rows)
            result_df = job(
                self.spark, self.transactions, *inputs, self.output
            ).result()
            self.forget_last_commit()
        return result_df


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobDirs(spark, tmp_path)


def split_into_three_batches(rows: list) -> list[list]:
    return [rows[start::3] for start in range(3)]


def test_running_job_reloads_watchlist_and_preserves_earlier_results(spark, site):
    site.set_list("old")
    job = screening.stream_screen_requests(
        spark, site.requests, site.lists, site.output, Pace(interval="0 seconds")
    )
    initial_requests = [
        make_request(1, "send", "ethereum", "old"),
        make_request(2, "send", "ethereum", "new"),
    ]
    new_requests = [
        make_request(3, "send", "ethereum", "old"),
        make_request(4, "send", "ethereum", "new", offset=-(10**8)),
    ]
    try:
        for rows in (initial_requests, initial_requests + new_requests):
            site.land("screening_requests", rows)
            while job.read().count() < len(rows):
                job.query.processAllAvailable()
            site.set_list("new")
    finally:
        job.query.stop()
    assert_same_rows(
        job.read().select("request_id", "is_risky"),
        [(1, True), (2, False), (3, False), (4, True)],
    )


def test_outbox_recovers_from_crash_and_ignores_duplicates(spark, site):
    def crash(_):
        raise InterruptedError

    job_args = (spark, site.requests, site.lists, site.output)
    notified_batch_ids = []
    hit = make_request(1, "send", "bsc", "bad")
    anonymous = make_request(2, "send", "bsc", "bad", user=None)
    site.set_list("bad")
    site.land(
        "screening_requests",
        [
            hit,
            hit,
            anonymous,
            make_request(3, "send", "bsc", "good"),
            make_request(4, None, "bsc", "bad"),
        ],
    )
    with pytest.raises(StreamingQueryException):
        screening.stream_alert_outbox(*job_args, notify=crash).result()
    site.land(
        "screening_requests",
        [hit, make_request(5, "recive", "bsc", "bad", offset=-(10**8))],
    )
    outbox_df = screening.stream_alert_outbox(
        *job_args, notify=notified_batch_ids.append
    ).result()
    assert_same_rows(
        outbox_df.select("request_id", "recipient", "batch_id"),
        [(1, "user", 0), (5, "user", 1)],
    )
    assert notified_batch_ids == [0, 1]


def test_running_outbox_job_uses_current_watchlist(spark, site, large_scale):
    def make_send_request(request_id: int, address: str) -> dict:
        return make_request(request_id, "send", "ethereum", address)

    site.set_list("old")
    notified_batch_ids = []
    trigger = Pace(interval="0 seconds")
    job = screening.stream_alert_outbox(
        spark,
        site.requests,
        site.lists,
        site.output,
        trigger,
        notified_batch_ids.append,
    )
    first_batch = [make_send_request(1, "old"), make_send_request(2, "new")]
    try:
        for batch_id, rows in enumerate(
            [
                first_batch,
                [
                    *first_batch,
                    make_send_request(3, "old"),
                    *[make_send_request(4, "new")] * 200,
                ],
            ]
        ):
            site.land("screening_requests", rows)
            while batch_id not in notified_batch_ids:
                job.query.processAllAvailable()
            site.set_list("new")
    finally:
        job.query.stop()
    assert_same_rows(job.read().select("request_id", "batch_id"), [(1, 0), (4, 1)])


def test_initially_empty_stream_salts_hot_keys_in_later_batches(
    spark, site, large_scale, monkeypatch
):
    salted, original_spread = [], HotKeys.spread
    monkeypatch.setattr(
        HotKeys,
        "spread",
        lambda hot_keys, df: salted.append(bool(hot_keys))
        or original_spread(hot_keys, df),
    )
    site.set_list("hub")
    trigger = Pace(interval="0 seconds")
    job = screening.stream_screen_transactions(
        spark, site.transactions, site.lists, site.output, trigger
    )
    try:
        site.land(
            "block_transactions",
            [transaction(f"t{i}", f"a{i}", "hub") for i in range(500)],
        )
        while job.read().count() < 500:
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert salted == [True]


def test_streaming_alerts_match_batch_alerts(spark, site, awkward_dir, large_scale):
    replace_watchlists(read_table(spark, awkward_dir, "watchlist"), site.lists)
    alerts_df = site.feed(
        screening.stream_screen_transactions,
        split_into_three_batches(build_edge_case_tables()["block_transactions"]),
        site.lists,
    )
    assert_matches_sql(
        alerts_df,
        f"SELECT * EXCLUDE (short_message) FROM ({screening_sql.TRANSACTION_ALERTS})",
        awkward_dir,
    )


def test_late_rows_update_hourly_aggregates(site, large_scale):
    both_watchlisted = transaction("t1", "bad", "bad", "5", 3599)
    batches = [
        [
            both_watchlisted,
            transaction("t2", "a", "b", "7", 3600),
            transaction("t3", "bad", "b", offset=None),
        ],
        [transaction("t4", "a", "bad", "junk", 10**8)],
        [
            both_watchlisted,
            transaction("t5", None, "bad", "2", 0),
            transaction("t6", "a", "b", "9", 1),
        ],
    ]
    site.set_list("bad")
    expected = [
        (START, 3, 2, 7.0),
        (START + 3600, 1, 0, 0.0),
        (START + 10**8 // 3600 * 3600, 1, 1, 0.0),
    ]
    assert_same_rows(
        site.feed(screening.stream_hourly_alerts, batches, site.lists).drop("chain"),
        expected,
    )


def test_warnings_join_payments_regardless_of_arrival_order(spark, site):
    payments = [
        transaction(f"t{delay}", "user", "bad", offset=3000 + delay)
        for delay in (-1, 0, 3600, 3601)
    ]
    unrelated_payments = [
        transaction("x", "other", "bad", offset=3000),
        transaction("y", "user", "bad", offset=3000, chain="polygon"),
    ]
    send_request = make_request(1, "send", "bsc", "bad", offset=3000)
    receive_request = make_request(2, "recive", "bsc", "bad", offset=3000)
    site.set_list("bad")
    for requests, transactions in [
        ([receive_request], payments[:2] + unrelated_payments),
        ([send_request], []),
        (
            [send_request, make_request(3, "send", "ethereum", "bad", offset=6601)],
            payments,
        ),
    ]:
        site.land("screening_requests", requests)
        site.land("block_transactions", transactions)
        matches_df = screening.stream_ignored_warnings(
            spark, site.requests, site.transactions, site.lists, site.output
        ).result()
        site.forget_last_commit()
    assert_same_rows(
        matches_df.select("request_id", "_id", "delay_seconds"),
        [(1, "t0", 0), (1, "t3600", 3600), (3, "t3601", 0)],
    )


def test_streaming_features_match_batch_features(site, awkward_dir):
    features_df = site.feed(
        behaviour.stream_address_features,
        split_into_three_batches(build_edge_case_tables()["block_transactions"]),
    )
    assert_matches_sql(
        features_df, build_non_null_features_sql("block_transactions"), awkward_dir
    )


def test_streaming_scores_match_batch_scores(spark, site, awkward_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    saved_detectors.train_detector(spark, awkward_dir, model_dir, until=START)
    scoring_rows = [
        row
        for row in build_edge_case_tables()["block_transactions"]
        if (row["block_timestamp"] or 0) >= START
    ]
    streamed_df = site.feed(
        behaviour.stream_outlier_scores,
        split_into_three_batches(scoring_rows),
        model_dir,
    )
    expected_df = saved_detectors.score_addresses(
        spark, awkward_dir, model_dir, since=START
    ).drop("threshold")
    assert_same_rows(streamed_df.select(expected_df.columns), expected_df)
    assert streamed_df.where("chain = 'lone'").collect() == [
        ("lone", "a", 1, 1, None, None)
    ]


def test_late_sends_complete_extend_and_merge_bursts(site):
    def make_sends(sender: str, *offsets: int) -> list[dict]:
        return [
            transaction(f"{sender}{offset}", sender, f"to{offset % 2}", offset=offset)
            for offset in offsets
        ]

    batches = [
        make_sends("joined", 0, 1, 2, 3, 4, 604, 605, 606, 607, 608, 909)
        + make_sends("completed", 0, 300, 600, 900),
        make_sends("joined", 304, 0)
        + make_sends("completed", 1200)
        + make_sends("moved", 10, 12, 14, 16, 18),
        make_sends("moved", -290)
        + make_sends("short", 1, 2, 3, 4) * 2
        + make_sends("joined", 5000, 2**63 - 1 - START),
    ]
    bursts_df = site.feed(behaviour.stream_sender_bursts, batches)
    expected = [
        ("joined", 0, 608, 11, 2),
        ("completed", 0, 1200, 5, 1),
        ("moved", -290, 18, 6, 1),
    ]
    relative_bursts_df = bursts_df.selectExpr(
        "from_address",
        f"started_at - {START}",
        f"ended_at - {START}",
        "tx_count",
        "receivers",
    )
    assert_same_rows(relative_bursts_df, expected)


def test_streaming_bursts_match_batch_bursts(spark, site, awkward_dir):
    expected = find_bursts(
        get_distinct_sends(read_table(spark, awkward_dir, "block_transactions"))
    ).collect()
    assert expected
    assert_same_rows(
        site.feed(
            behaviour.stream_sender_bursts,
            split_into_three_batches(build_edge_case_tables()["block_transactions"]),
        ),
        expected,
    )


def test_csv_ingestion_deduplicates_rows(spark, site, tmp_path):
    # The truncated line is synthetic test data.
    files = [
        ("polygon", ["t,1,5,a,,,,b,10,1", "t,1,5", ",,,,,,,,,"]),
        (
            "polygon",
            [
                '"t"," 1","5","a","","","","b","10","1"',
                "t,1,5,a,,,,b,11,1",
                ",,,,,,,,,",
                "",
            ],
        ),
        ("fantom", ["t,1,5,a,,,,b,10,1"]),
    ]
    (tmp_path / "raw").mkdir()
    for file_index, (chain, lines) in enumerate(files):
        job = ingestion.stream_ingest_transaction_files(
            spark, str(tmp_path / "raw"), site.output, Pace(interval="0 seconds")
        )
        try:
            (tmp_path / "unfinished").write_text("\n".join(lines))
            (tmp_path / "raw" / f"chain={chain}").mkdir(exist_ok=True)
            (tmp_path / "unfinished").rename(
                tmp_path / "raw" / f"chain={chain}" / f"{file_index}.csv"
            )
            while job.read().count() < file_index + 2:
                job.query.processAllAvailable()
        finally:
            job.query.stop()
    expected = [
        ("polygon", "t", "10"),
        ("polygon", "t", "11"),
        ("polygon", None, None),
        ("fantom", "t", "10"),
    ]
    assert_same_rows(job.read().select("chain", "_id", "value"), expected)
    quarantine_df = spark.read.parquet(f"{site.output}/malformed_lines")
    assert_same_rows(quarantine_df.select("chain", "line"), [("polygon", "t,1,5")])
