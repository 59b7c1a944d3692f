"""Tests for screening verdicts and the end-to-end pipeline from raw transactions to verdicts."""

import json

import numpy as np
import pytest

from chainsieve.plans import detection, end_to_end, screening, watchlists
from chainsieve.plans.screening_sql import evaluated_requests_sql
from tests.support import assert_same_rows, make_request, run_sql, write_tables


def test_verdicts_match_hand_computed_values(spark, tmp_path):
    incoming_warning = (
        "Warning: flagged address 0xaa sent you a transaction on polygon."
    )
    outgoing_template = "Warning: you are sending to flagged address {} on {}."
    cases = [
        (
            ("recive", "polygon", "0xaa"),
            ("polygon", "in", True, incoming_warning, None),
        ),
        (
            ("receive", "polygon", "0xaa"),
            ("polygon", "out", True, outgoing_template.format("0xaa", "polygon"), None),
        ),
        (
            ("send", "bsc", "0xbb"),
            ("ethereum", "out", True, outgoing_template.format("0xbb", "bsc"), None),
        ),
        (("send", "fantom", "0xaa"), ("fantom", "out", False, None, None)),
        (("send", "Polygon", "0xaa"), ("ethereum", "out", False, None, None)),
        (("send", "polygon", "0xAA"), ("polygon", "out", False, None, None)),
        (("", "", ""), ("ethereum", "out", False, None, None)),
        (("send", None, None), (None, None, False, None, "missing field: space")),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        screening_requests=[
            make_request(request_id, *request_args)
            for request_id, (request_args, _) in enumerate(cases)
        ]
        * 2,
        watchlist=[
            ("0xaa", "polygon"),
            ("0xaa", "polygon"),
            ("0xbb", "ethereum"),
            ("", "ethereum"),
            (None, "fantom"),
        ],
    )
    for _ in range(2):
        actual_df = screening.screen_requests(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(
            actual_df,
            [
                (request_id, "user", *verdict)
                for request_id, (_, verdict) in enumerate(cases)
            ],
        )
    outbox_df = spark.read.parquet(str(tmp_path / "out" / "outbox"))
    assert_same_rows(
        outbox_df.select("request_id", "recipient"),
        [(0, "user"), (1, "user"), (2, "user")],
    )


def test_transaction_alerts_are_written_to_outbox_exactly_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        alerts_df = screening.screen_transactions(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outbox")).drop("batch_id"), alerts_df
    )


def test_reply_preserves_null_addresses_and_special_characters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        screening_requests=[make_request(1, "recive", "x", 'zoë "\\\n', user=None)],
    )
    assert json.loads(screening.screening_replies(spark, data_dir).first().reply) == {
        "success": True,
        "warning": "Confirm this transaction before continuing.",
        "transaction": {
            "from_address": 'zoë "\\\n',
            "to_address": None,
            "block_timestamp": 1696896000,
            "item_timestamp": "2023-10-10T00:00:00Z",
        },
    }


@pytest.fixture(scope="module")
def expected_verdicts(spark, sample_dir, tmp_path_factory):
    extract_sql = """
        SELECT * REPLACE (nullif(from_address, '') AS from_address, nullif(to_address, '') AS to_address)
        FROM block_transactions WHERE block_timestamp >= 1696896000"""
    extract_dir = write_tables(
        tmp_path_factory.mktemp("extract"),
        block_transactions=run_sql(extract_sql, sample_dir).to_pylist(),
    )
    scores = (
        detection.isolation_forest_scores(spark, extract_dir)
        .toPandas()
        .set_index(["chain", "user_address"])
        .score
    )
    thresholds = {
        chain: float(np.quantile(values, 0.99))
        for chain, values in scores.groupby("chain")
    }
    valid_requests = run_sql(
        f"SELECT request_id, chain, with_user FROM {evaluated_requests_sql()} WHERE error IS NULL",
        sample_dir,
    )
    verdicts, scores = [], scores.to_dict()
    for request_id, chain, address in (
        row.values() for row in valid_requests.to_pylist()
    ):
        score = scores.get((chain, address))
        verdicts.append(
            (
                request_id,
                chain,
                address,
                score is not None,
                score,
                thresholds[chain],
                (score or 0) > thresholds[chain],
            )
        )
    return verdicts


def test_pipeline_resumes_after_interruption_in_any_stage(
    spark, sample_dir, tmp_path, monkeypatch, expected_verdicts
):
    def interrupt(*_):
        raise InterruptedError

    steps = [
        "select_transactions",
        "address_features",
        "publish_outliers",
        "request_warnings",
    ]
    for num_completed, step in enumerate(steps):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(end_to_end, step, interrupt)
            end_to_end.extract_detect_and_screen(spark, sample_dir, str(tmp_path))
        assert len(list(tmp_path.glob("*/*/_FINISHED"))) == num_completed
    for step in steps[:-1]:
        monkeypatch.setattr(end_to_end, step, interrupt)
    assert_same_rows(
        end_to_end.extract_detect_and_screen(spark, sample_dir, str(tmp_path)),
        expected_verdicts,
    )

    warned_ids = [
        row.request_id for row in spark.read.parquet(str(tmp_path / "outbox")).collect()
    ]
    requests_with_user = run_sql(
        "SELECT request_id FROM screening_requests WHERE user_address IS NOT NULL",
        sample_dir,
    )
    risky_ids = {
        request_id for request_id, *_, is_risky in expected_verdicts if is_risky
    }
    assert warned_ids and sorted(warned_ids) == sorted(
        risky_ids & set(requests_with_user["request_id"].to_pylist())
    )


def test_rerun_recomputes_only_stages_affected_by_changed_parameter(
    spark, tiny_dir, tmp_path
):
    def count_risky(**options) -> int:
        return (
            end_to_end.extract_detect_and_screen(
                spark, tiny_dir, str(tmp_path), **options
            )
            .where("is_risky")
            .count()
        )

    assert count_risky() == count_risky() < count_risky(contamination=0.2)
    assert sorted(path.parent.name for path in tmp_path.glob("*/version=2")) == [
        "detection",
        "screening",
    ]
    assert count_risky(contamination=0.2, since=2**40) == 0
    warned_ids_df = spark.read.parquet(str(tmp_path / "outbox")).select("request_id")
    assert warned_ids_df.count() == warned_ids_df.distinct().count()


def test_watchlist_refresh_retries_interrupted_run_then_starts_new_run(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def refresh_and_count_outcomes(**options) -> dict:
        changes_df = watchlists.refresh_watchlist(
            spark, tiny_dir, str(tmp_path), **options
        )
        return dict(changes_df.groupBy("outcome").count().collect())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(watchlists, "replace_watchlists", interrupt)
        refresh_and_count_outcomes()
    first_counts = refresh_and_count_outcomes()
    second_counts = refresh_and_count_outcomes(contamination=0.2)
    assert first_counts["removed"] > 0 and "removed" not in second_counts
    assert (
        second_counts["added"]
        > second_counts["kept"]
        == first_counts["added"] + first_counts.get("kept", 0)
    )
    with pytest.raises(ValueError, match="same input"):
        refresh_and_count_outcomes(run=2)
