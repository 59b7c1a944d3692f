"""Screen transactions, token transfers and lending events against the watchlists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.chains import DEFAULT_CHAIN
from chainsieve.functions import messages
from chainsieve.functions.messages import DEFAULT_TEMPLATES, MessageTemplates
from chainsieve.functions.numbers import sum_or_zero
from chainsieve.functions.times import HOUR, floor_to, utc_date
from chainsieve.operators.enrichment import get_token_market_data, transfer_value_usd
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.transactions import amount, explode_legs

ALERT_KEY = ["chain", "_id", "direction"]


def _find_alert_recipients(
    df: DataFrame, watchlist: Watchlist, *columns: Column | str
) -> DataFrame:
    """Return one row per leg with a non-null party (``recipient``) and a listed counterparty (``flagged_address``)."""
    legs = explode_legs(df, "chain", *columns).where(F.col("user_address").isNotNull())
    return watchlist.keep(legs, "counterparty").withColumnsRenamed(
        {"user_address": "recipient", "counterparty": "flagged_address"}
    )


def build_transaction_alerts(
    transactions: DataFrame,
    watchlist: Watchlist,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Build up to two alerts per transaction, deduplicating only the small set of watchlist hits."""
    hits = _find_alert_recipients(
        transactions, watchlist, "_id", "block_timestamp"
    ).distinct()
    direction = F.col("direction")
    address = F.col("flagged_address")
    return hits.select(
        "chain",
        "_id",
        "direction",
        "recipient",
        "flagged_address",
        "block_timestamp",
        messages.warning_message(direction, address, F.col("chain"), templates).alias(
            "message"
        ),
        messages.warning_message_short(direction, address, templates).alias(
            "short_message"
        ),
    )


def build_daily_digests(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by chain, recipient and UTC day, including the flagged address with the most alerts."""
    group_keys = ["chain", "recipient", "alert_date"]
    with_date = alerts.withColumn("alert_date", utc_date(F.col("block_timestamp")))
    counts_by_address = with_date.groupBy(*group_keys, "flagged_address").agg(
        F.count_if(F.col("direction") == "in").alias("incoming"),
        F.count_if(F.col("direction") == "out").alias("outgoing"),
    )
    sort_key = F.struct(-(F.col("incoming") + F.col("outgoing")), "flagged_address")
    return counts_by_address.groupBy(group_keys).agg(
        F.sum("incoming").alias("incoming_alerts"),
        F.sum("outgoing").alias("outgoing_alerts"),
        F.count("*").alias("flagged_addresses"),
        F.min_by("flagged_address", sort_key).alias("main_flagged_address"),
    )


def build_transfer_alerts(
    transfers: DataFrame, tokens: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Build up to two alerts per token transfer, enriched with the token symbol and USD value where available."""
    with_chain = transfers.withColumn("chain", F.lit(DEFAULT_CHAIN))
    hits = _find_alert_recipients(
        with_chain,
        watchlist,
        "transaction_hash",
        "log_index",
        "contract_address",
        "value",
    ).distinct()
    return lookup_join(
        hits, get_token_market_data(tokens), ["contract_address"], "left"
    ).select(
        "transaction_hash",
        "log_index",
        "direction",
        "recipient",
        "flagged_address",
        "contract_address",
        "symbol",
        transfer_value_usd().alias("amount_usd"),
    )


def find_listed_lending_events(events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the distinct lending events sent by a listed wallet or made on behalf of a listed user."""
    event_columns = [
        "_id",
        "block_timestamp",
        "contract_address",
        "event_type",
        "reserve",
        "amount",
        "wallet",
        "user_address",
    ]
    flags = {"wallet_listed": "wallet", "user_listed": "user_address"}
    with_flags = watchlist.mark(
        events.select(*event_columns, F.lit(DEFAULT_CHAIN).alias("chain")), flags
    )
    return (
        with_flags.where("wallet_listed OR user_listed")
        .select(*event_columns, *flags)
        .distinct()
    )


def count_hourly_alerts(transactions: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Aggregate total and flagged transactions per chain and hour. Input must be deduplicated and have timestamps."""
    with_flags = watchlist.mark(
        transactions, {"sender_listed": "from_address", "receiver_listed": "to_address"}
    )
    is_flagged = F.col("sender_listed") | F.col("receiver_listed")
    return with_flags.groupBy(
        "chain", floor_to(F.col("block_timestamp"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("tx_count"),
        F.count_if(is_flagged).alias("flagged_count"),
        sum_or_zero(F.when(is_flagged, amount())).alias("flagged_amount"),
    )
