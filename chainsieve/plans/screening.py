"""Screening jobs that alert users who interact with watchlisted addresses."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators.screening.alerts import (
    ALERT_KEY,
    build_daily_digests,
    find_listed_lending_events,
    build_transaction_alerts,
    build_transfer_alerts,
)
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.screening.requests import (
    select_request_lookup_keys,
    build_daily_report,
    evaluate_requests,
    evaluate_requests_as_of,
    find_near_misses,
    build_request_replies,
    request_warnings,
    select_verdicts,
)
from chainsieve.operators.transactions import explode_parties
from chainsieve.sources.outbox import Outbox
from chainsieve.sources.scratch import resolve_output_folder, materialize
from chainsieve.sources.tables import read_table
from chainsieve.sources.watchlists import load_watchlists, replace_watchlists


def load_current_watchlist(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str | None = None,
    traffic: DataFrame | None = None,
) -> Watchlist:
    """Load the current watchlist from the files in ``lists_dir`` if given, otherwise from the ``watchlist`` table."""
    entries = (
        load_watchlists(spark, lists_dir)
        if lists_dir
        else read_table(spark, data_dir, "watchlist")
    )
    return Watchlist(entries, traffic)


def load_transactions_and_watchlist(
    spark: SparkSession, data_dir: str, lists_dir: str | None
) -> tuple[DataFrame, Watchlist]:
    """Load all transactions and the current watchlist, prepared for sender and receiver lookups."""
    transactions = read_table(spark, data_dir, "block_transactions")
    return transactions, load_current_watchlist(
        spark, data_dir, lists_dir, explode_parties(transactions, "chain")
    )


def load_evaluated_requests(
    spark: SparkSession, data_dir: str, lists_dir: str | None
) -> DataFrame:
    """Load and deduplicate the logged requests, and evaluate them against the current watchlist."""
    requests = read_table(spark, data_dir, "screening_requests")
    watchlist = load_current_watchlist(
        spark, data_dir, lists_dir, select_request_lookup_keys(requests)
    )
    return evaluate_requests(requests.distinct(), watchlist)


def screen_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Screen each request against the watchlist files in ``lists_dir``, and post new warnings to ``outbox``.

    Without ``lists_dir``, the ``watchlist`` table is first published to ``lists`` in the output directory.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if lists_dir is None:
        lists_dir = f"{output_dir}/lists"
        replace_watchlists(read_table(spark, data_dir, "watchlist"), lists_dir)
    evaluated_df = materialize(load_evaluated_requests(spark, data_dir, lists_dir)).df
    Outbox(spark, f"{output_dir}/outbox").post(
        request_warnings(evaluated_df), ["request_id"], "received_at"
    )
    return select_verdicts(evaluated_df)


def screening_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON reply to every request."""
    return build_request_replies(
        read_table(spark, data_dir, "screening_requests").distinct()
    )


def screen_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen historical requests against the watchlist as of the time each was received."""
    requests = read_table(spark, data_dir, "screening_requests")
    return evaluate_requests_as_of(
        requests, read_table(spark, data_dir, "watchlist_editions")
    )


def screen_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Alert the counterparty of every transaction with a watchlisted address, posting new alerts to ``outbox``."""
    alerts = materialize(
        build_transaction_alerts(
            *load_transactions_and_watchlist(spark, data_dir, lists_dir)
        )
    ).df
    Outbox(spark, f"{resolve_output_folder(spark, output_dir)}/outbox").post(
        alerts, ALERT_KEY, "block_timestamp"
    )
    return alerts


def daily_alert_digests(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Aggregate each recipient's transaction alerts into a daily digest to limit alert volume for active users."""
    return build_daily_digests(
        build_transaction_alerts(
            *load_transactions_and_watchlist(spark, data_dir, lists_dir)
        )
    )


def screen_token_transfers(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Build alerts for token transfers involving watchlisted addresses, with the token symbol and USD value."""
    transfers = read_table(spark, data_dir, "token_transfers")
    tokens = read_table(spark, data_dir, "tokens")
    return build_transfer_alerts(
        transfers, tokens, load_current_watchlist(spark, data_dir, lists_dir)
    )


def screen_lending_events(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Find the lending events initiated by, or on behalf of, a watchlisted address."""
    events = read_table(spark, data_dir, "lending_events")
    return find_listed_lending_events(
        events, load_current_watchlist(spark, data_dir, lists_dir)
    )


def screening_daily_report(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Report the screening service's requests, errors, fallbacks and hits per day and chain."""
    return build_daily_report(load_evaluated_requests(spark, data_dir, lists_dir))


def screening_near_misses(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Find unflagged requests whose address matches only after normalization or on another chain's watchlist."""
    requests = read_table(spark, data_dir, "screening_requests")
    watchlist = load_current_watchlist(
        spark, data_dir, lists_dir, select_request_lookup_keys(requests)
    )
    return find_near_misses(evaluate_requests(requests, watchlist), watchlist)


JOBS = [
    screen_requests,
    screening_replies,
    screen_requests_as_of,
    screen_transactions,
    daily_alert_digests,
    screen_token_transfers,
    screen_lending_events,
    screening_daily_report,
    screening_near_misses,
]
