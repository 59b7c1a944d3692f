"""Screen requests and transactions as they arrive.

Watchlist files are reloaded for every micro-batch, so updates take effect without a restart. Hot address keys
are also detected per batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.operators.screening.alerts import (
    ALERT_KEY,
    count_hourly_alerts,
    build_transaction_alerts,
)
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.screening.requests import (
    PAYMENTS_SCHEMA,
    WARNED_PAYERS_SCHEMA,
    build_edition_warnings,
    find_ignored_warnings,
    evaluate_requests,
    find_payments_to_listed,
    request_warnings,
    select_verdicts,
    find_warned_payers,
)
from chainsieve.operators.transactions import PARTY_COLUMNS
from chainsieve.schemas import BOOLEAN, CHAIN, DOUBLE, LONG, STRING, make_schema
from chainsieve.sources.daily import DailyTable, collect_day_partitions
from chainsieve.sources.journal import Journal, Table
from chainsieve.sources.outbox import Outbox
from chainsieve.sources.scratch import materialize
from chainsieve.sources.watchlists import load_editions, load_watchlists
from chainsieve.streaming.runner import Pace, RunningJob, batch_name

SEEN_REQUESTS_SCHEMA = make_schema(request_id=LONG, received_at=LONG)
SEEN_TRANSACTIONS_SCHEMA = make_schema(CHAIN, _id=STRING, block_timestamp=LONG)
VERDICTS_SCHEMA = make_schema(
    SEEN_REQUESTS_SCHEMA,
    user_address=STRING,
    chain=STRING,
    direction=STRING,
    is_risky=BOOLEAN,
    message=STRING,
    error=STRING,
)
WARNINGS_SCHEMA = make_schema(
    request_id=LONG, recipient=STRING, received_at=LONG, message=STRING
)
EDITION_WARNINGS_SCHEMA = make_schema(
    request_id=LONG,
    recipient=STRING,
    chain=STRING,
    flagged_address=STRING,
    received_at=LONG,
    edition_at=LONG,
    message=STRING,
)
ALERTS_SCHEMA = make_schema(
    CHAIN,
    _id=STRING,
    direction=STRING,
    recipient=STRING,
    flagged_address=STRING,
    block_timestamp=LONG,
    message=STRING,
)
HOUR_KEY = ["chain", "hour_start"]
HOURLY_COUNTS_SCHEMA = make_schema(
    CHAIN, hour_start=LONG, tx_count=LONG, flagged_count=LONG, flagged_amount=DOUBLE
)

NotifyCallback = Callable[[int], None]


def _load_current_watchlist(spark: SparkSession, lists_dir: str) -> Watchlist:
    return Watchlist(load_watchlists(spark, lists_dir))


def _read_transaction_stream(
    spark: SparkSession, transactions_dir: str, pace: Pace, *columns: str
) -> DataFrame:
    transactions = pace.read(spark, transactions_dir, "block_transactions")
    return transactions.select(
        *SEEN_TRANSACTIONS_SCHEMA.names, *PARTY_COLUMNS, *columns
    )


def stream_screen_requests(
    spark: SparkSession,
    requests_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> RunningJob:
    """Record one verdict per request. Later duplicates and watchlist updates do not change it."""
    verdicts = DailyTable(
        spark, f"{output_dir}/verdicts", VERDICTS_SCHEMA, "received_at", ["request_id"]
    )

    def screen_batch(requests: DataFrame, batch_id: int) -> None:
        verdicts.add(
            evaluate_requests(requests, _load_current_watchlist(spark, lists_dir))
        )

    query = pace.start(
        pace.read(spark, requests_dir, "screening_requests"), screen_batch, output_dir
    )
    return RunningJob(query, lambda: select_verdicts(verdicts.read()))


def _start_deduplicated_warning_stream(
    requests: DataFrame,
    build_warnings: Callable[[DataFrame], DataFrame],
    schema: StructType,
    output_dir: str,
    pace: Pace,
    notify: NotifyCallback | None,
) -> RunningJob:
    """Start a stream that publishes warnings for previously unseen requests.

    Requests are marked as seen only after their batch is published, so a failure in between loses no warnings.
    """
    outbox = Outbox(requests.sparkSession, f"{output_dir}/outbox")
    seen = DailyTable(
        requests.sparkSession,
        f"{output_dir}/seen",
        SEEN_REQUESTS_SCHEMA,
        "received_at",
        ["request_id"],
    )

    def publish_warnings(batch: DataFrame, batch_id: int) -> None:
        new_requests = materialize(seen.unseen(batch))
        if batch_id not in outbox:
            warnings = (
                build_warnings(batch)
                .distinct()
                .join(
                    new_requests.select("request_id").joinable,
                    "request_id",
                    "left_semi",
                )
            )
            outbox.write_batch(warnings, batch_id)
        seen.append(new_requests.df)
        if notify:
            notify(batch_id)

    return RunningJob(
        pace.start(requests, publish_warnings, output_dir), lambda: outbox.read(schema)
    )


def stream_alert_outbox(
    spark: SparkSession,
    requests_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    notify: NotifyCallback | None = None,
) -> RunningJob:
    """Record the warning for each risky request exactly once, in ``outbox/batch_id=<number>``.

    ``notify`` is called with the ID of each completed batch, including replays, to signal a consumer.
    """

    def build_warnings(batch: DataFrame) -> DataFrame:
        return request_warnings(
            evaluate_requests(batch, _load_current_watchlist(spark, lists_dir))
        )

    requests = pace.read(spark, requests_dir, "screening_requests")
    return _start_deduplicated_warning_stream(
        requests, build_warnings, WARNINGS_SCHEMA, output_dir, pace, notify
    )


def stream_warning_service(
    spark: SparkSession,
    requests_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    notify: NotifyCallback | None = None,
) -> RunningJob:
    """Publish warnings like ``stream_alert_outbox``, adding the flagged address and its watchlist edition.

    Watchlist files have the columns ``user_address`` and ``published_at``. The service may start before any
    watchlist is published; a chain without one produces no matches.
    """

    def build_warnings(batch: DataFrame) -> DataFrame:
        return build_edition_warnings(batch, load_editions(spark, lists_dir))

    requests = pace.read(spark, requests_dir, "screening_requests")
    return _start_deduplicated_warning_stream(
        requests, build_warnings, EDITION_WARNINGS_SCHEMA, output_dir, pace, notify
    )


def stream_screen_transactions(
    spark: SparkSession,
    transactions_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> RunningJob:
    """Alert the counterparty once per transaction with a watchlisted address, however late duplicates arrive."""
    alerts = DailyTable(
        spark, f"{output_dir}/alerts", ALERTS_SCHEMA, "block_timestamp", ALERT_KEY
    )

    def screen_batch(batch: DataFrame, batch_id: int) -> None:
        alerts.add(
            build_transaction_alerts(batch, _load_current_watchlist(spark, lists_dir))
        )

    return RunningJob(
        pace.start(
            _read_transaction_stream(spark, transactions_dir, pace),
            screen_batch,
            output_dir,
        ),
        alerts.read,
    )


def stream_hourly_alerts(
    spark: SparkSession,
    transactions_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> RunningJob:
    """Aggregate total and watchlist-flagged transactions by chain and hour. Late rows update their hour's totals."""
    seen = DailyTable(
        spark,
        f"{output_dir}/seen",
        SEEN_TRANSACTIONS_SCHEMA,
        "block_timestamp",
        ["chain", "_id"],
    )
    journal = Journal(
        spark, f"{output_dir}/tables", {"hours": Table(HOURLY_COUNTS_SCHEMA, HOUR_KEY)}
    )

    def update_hourly_counts(batch: DataFrame, batch_id: int) -> None:
        new_keys = materialize(seen.unseen(batch))
        if batch_name(batch_id) not in journal:
            new_transactions = batch.distinct().join(
                new_keys.joinable, SEEN_TRANSACTIONS_SCHEMA.names, "left_semi"
            )
            batch_counts = materialize(
                count_hourly_alerts(
                    new_transactions, _load_current_watchlist(spark, lists_dir)
                )
            )
            sums = [
                F.sum(name).alias(name)
                for name in HOURLY_COUNTS_SCHEMA.names
                if name not in HOUR_KEY
            ]
            with journal.run(batch_name(batch_id)) as run:
                existing_counts = run.read(
                    "hours",
                    lambda hours: hours.join(
                        batch_counts.joinable, HOUR_KEY, "left_semi"
                    ),
                )
                run.write(
                    "hours",
                    existing_counts.unionByName(batch_counts.df)
                    .groupBy(HOUR_KEY)
                    .agg(*sums),
                )
        seen.append(new_keys.df)

    transactions = _read_transaction_stream(
        spark, transactions_dir, pace, "value"
    ).where("block_timestamp IS NOT NULL")
    return RunningJob(
        pace.start(transactions, update_hourly_counts, output_dir),
        lambda: journal.read("hours"),
    )


def stream_ignored_warnings(
    spark: SparkSession,
    requests_dir: str,
    transactions_dir: str,
    lists_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> RunningJob:
    """Find users who paid a flagged address within an hour of a warning, regardless of which event arrives first."""
    warnings = DailyTable(
        spark,
        f"{output_dir}/warnings",
        WARNED_PAYERS_SCHEMA,
        "received_at",
        ["request_id"],
    )
    payments = DailyTable(
        spark,
        f"{output_dir}/payments",
        PAYMENTS_SCHEMA,
        "block_timestamp",
        ["chain", "_id"],
    )
    schema = find_ignored_warnings(warnings.read(()), payments.read(())).schema
    matches = DailyTable(
        spark, f"{output_dir}/matches", schema, "block_timestamp", ["request_id", "_id"]
    )

    def match_warnings_to_payments(batch: DataFrame, batch_id: int) -> None:
        watchlist = _load_current_watchlist(spark, lists_dir)
        batch_warnings = materialize(
            find_warned_payers(batch.where("is_request"), watchlist)
        ).df
        batch_payments = materialize(
            find_payments_to_listed(batch.where("NOT is_request"), watchlist)
        ).df
        warnings.add(batch_warnings)
        payments.add(batch_payments)
        candidate_payments = payments.read(
            day + offset
            for day in collect_day_partitions(batch_warnings, "received_at")
            for offset in (0, 1)
        )
        candidate_warnings = warnings.read(
            day - offset
            for day in collect_day_partitions(batch_payments, "block_timestamp")
            for offset in (0, 1)
        )
        matches.add(
            find_ignored_warnings(batch_warnings, candidate_payments).union(
                find_ignored_warnings(candidate_warnings, batch_payments)
            )
        )

    requests = pace.read(spark, requests_dir, "screening_requests").withColumn(
        "is_request", F.lit(True)
    )
    transactions = _read_transaction_stream(spark, transactions_dir, pace).withColumn(
        "is_request", F.lit(False)
    )
    query = pace.start(
        requests.unionByName(transactions, allowMissingColumns=True),
        match_warnings_to_payments,
        output_dir,
    )
    return RunningJob(query, lambda: matches.read().drop("block_timestamp"))


JOBS = [
    stream_screen_requests,
    stream_alert_outbox,
    stream_warning_service,
    stream_screen_transactions,
    stream_hourly_alerts,
    stream_ignored_warnings,
]
