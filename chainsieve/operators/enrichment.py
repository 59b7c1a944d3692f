"""Enrich transactions with the called contract and the USD value of their transfers and lending events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.chains import CHAIN_IDS, DEFAULT_CHAIN
from chainsieve.functions.numbers import finite_or_null, safe_ratio
from chainsieve.operators.copies import first_per_key
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.transactions import amount, deduplicate_transactions
from chainsieve.sources.scratch import Measured, materialize


def chain_id() -> Column:
    """Map a row's ``chain`` to the chain id used in documents, or null for an unknown chain."""
    return F.create_map(
        *(F.lit(value) for pair in CHAIN_IDS.items() for value in pair)
    )[F.col("chain")]


def get_token_market_data(tokens: DataFrame) -> Measured:
    """Return ``symbol``, ``decimals`` and ``price`` per ``contract_address``, from the row with the smallest id."""
    unique_tokens = first_per_key(tokens, ["address"], "_id")
    return materialize(
        unique_tokens.selectExpr(
            "address AS contract_address", "symbol", "decimals", "price"
        )
    )


def transfer_value_usd() -> Column:
    """Return the USD value of a transfer that has been joined with `get_token_market_data`."""
    return safe_ratio(amount(), F.pow(F.lit(10.0), "decimals")) * F.col("price")


def _aggregate_transfers_and_events(
    transfers: DataFrame, events: DataFrame, market_data: Measured
) -> DataFrame:
    """Aggregate the count and USD value of transfers and lending events per ``hash`` on the default chain."""

    def with_usd_value(
        df: DataFrame, usd_value: Column, is_transfer: bool
    ) -> DataFrame:
        joined = lookup_join(df.distinct(), market_data, ["contract_address"], "left")
        return joined.select(
            "transaction_hash",
            finite_or_null(usd_value).alias("worth"),
            F.lit(is_transfer).alias("is_transfer"),
        )

    transfer_rows = transfers.select(
        "transaction_hash", "log_index", "contract_address", "value"
    )
    lending_rows = events.selectExpr(
        "transaction_hash", "_id", "reserve AS contract_address", "amount"
    )
    priced_events = with_usd_value(transfer_rows, transfer_value_usd(), True).union(
        with_usd_value(lending_rows, F.col("amount") * F.col("price"), False)
    )
    return priced_events.groupBy(
        F.lit(DEFAULT_CHAIN).alias("chain"), F.col("transaction_hash").alias("hash")
    ).agg(
        F.expr("count_if(is_transfer) AS transfer_count"),
        F.expr("sum(worth) FILTER (WHERE is_transfer) AS transfer_usd"),
        F.expr("count_if(NOT is_transfer) AS lending_count"),
        F.expr("sum(worth) FILTER (WHERE NOT is_transfer) AS lending_usd"),
        F.expr("count_if(worth IS NULL) AS unpriced_count"),
    )


def enriched(
    transactions: DataFrame,
    transfers: DataFrame,
    events: DataFrame,
    tokens: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Join each transaction with its receiving contract and transfer and lending totals. All inputs are deduplicated."""
    join_keys = ["chain_id", "to_address"]
    contract_rows = contracts.selectExpr(
        "_id", "chain_id", "address AS to_address", "true AS is_contract", "name"
    )
    contract_lookup = materialize(
        first_per_key(contract_rows, join_keys, "_id")
        .drop("_id")
        .withColumnRenamed("name", "contract_name")
    )
    event_totals = materialize(
        _aggregate_transfers_and_events(
            transfers, events, get_token_market_data(tokens)
        )
    )
    deduplicated = deduplicate_transactions(
        transactions, "hash", "to_address"
    ).withColumn("chain_id", chain_id())
    joined = lookup_join(
        lookup_join(deduplicated, contract_lookup, join_keys, "left"),
        event_totals,
        ["chain", "hash"],
        "left",
        like=transactions,
    )
    filled = joined.fillna(
        {
            "is_contract": False,
            "transfer_count": 0,
            "lending_count": 0,
            "unpriced_count": 0,
        }
    )
    return filled.select(
        "chain",
        "_id",
        "hash",
        "is_contract",
        "contract_name",
        *event_totals.df.columns[2:]
    )


def find_orphan_events(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the distinct transfers or lending events whose hash matches no transaction on the default chain."""
    hashes = transactions.where(F.col("chain") == DEFAULT_CHAIN).select(
        F.col("hash").alias("transaction_hash")
    )
    unmatched_hashes = materialize(
        events.select("transaction_hash")
        .distinct()
        .join(hashes.distinct(), "transaction_hash", "anti")
    )
    orphans = lookup_join(events, unmatched_hashes, ["transaction_hash"], "left_semi")
    return events.where("transaction_hash IS NULL").unionByName(orphans).distinct()
