"""Fund flow aggregations: counterparty edges, net flows, exact token balances and lending activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.addresses import ascii_upper
from chainsieve.functions.numbers import finite_or_null, finite_number, sum_or_zero
from chainsieve.functions.wide_integers import (
    AMOUNT_PATTERN,
    LIMBS,
    join_limbs,
    split_limbs,
)
from chainsieve.operators.transactions import (
    PARTY_COLUMNS,
    amount,
    explode_legs,
    succeeded,
    deduplicate_transactions,
)


def build_counterparty_edges(transactions: DataFrame) -> DataFrame:
    """Build one weighted edge per chain, sender and receiver, flagged ``reciprocal`` if the reverse edge exists.

    Both directions of a pair are aggregated in the same group to avoid a self-join.
    """
    with_both_parties = transactions.where(
        "from_address IS NOT NULL AND to_address IS NOT NULL"
    )
    deduplicated = deduplicate_transactions(
        with_both_parties, *PARTY_COLUMNS, amount(), "block_timestamp"
    )

    def aggregate_edge(name: str, matches_direction: Column) -> Column:
        timestamp = F.when(matches_direction, F.col("block_timestamp"))
        return F.struct(
            F.count_if(matches_direction).alias("tx_count"),
            F.sum(F.when(matches_direction, F.col("amount"))).alias("total_amount"),
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
        ).alias(name)

    is_low_to_high = F.col("from_address") <= F.col("to_address")
    grouped_pairs = deduplicated.groupBy(
        "chain",
        F.least(*PARTY_COLUMNS).alias("low"),
        F.greatest(*PARTY_COLUMNS).alias("high"),
    )
    directed_edges = grouped_pairs.agg(
        aggregate_edge("up", is_low_to_high), aggregate_edge("down", ~is_low_to_high)
    ).selectExpr(
        "chain",
        "stack(2, low, high, up, high, low, down) AS (from_address, to_address, edge)",
        "low = high OR (up.tx_count > 0 AND down.tx_count > 0) AS reciprocal",
    )
    return directed_edges.where("edge.tx_count > 0").select(
        "chain", *PARTY_COLUMNS, "edge.*", "reciprocal"
    )


def compute_net_flows(transactions: DataFrame) -> DataFrame:
    """Compute each address's inflow, outflow, fees and net flow. Failed transactions contribute only their fee."""
    fee = finite_number(F.col("gas_price")) * finite_number(F.col("receipt_gas_used"))
    deduplicated = deduplicate_transactions(
        transactions,
        *PARTY_COLUMNS,
        F.when(succeeded(), amount()).alias("moved"),
        fee.alias("fee"),
    )
    is_outgoing = F.col("direction") == "out"
    totals = (
        explode_legs(deduplicated, "chain", "moved", "fee")
        .where(F.col("user_address").isNotNull())
        .groupBy("chain", "user_address")
        .agg(
            sum_or_zero(F.when(~is_outgoing, F.col("moved"))).alias("received"),
            sum_or_zero(F.when(is_outgoing, F.col("moved"))).alias("sent"),
            sum_or_zero(F.when(is_outgoing, F.col("fee"))).alias("fees"),
        )
    )
    return totals.withColumn("net", F.expr("received - sent - fees"))


def compute_exact_token_balances(transfers: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net flow per token and holder, as full-precision decimal strings."""
    valid_transfers = (
        transfers.where(F.col("value").rlike(AMOUNT_PATTERN))
        .select(
            "transaction_hash", "log_index", "contract_address", *PARTY_COLUMNS, "value"
        )
        .distinct()
    )
    limb_names = [f"limb_{index}" for index in range(LIMBS)]
    limbs = [
        limb.alias(name) for limb, name in zip(split_limbs(F.col("value")), limb_names)
    ]
    limb_sums = [
        F.expr(
            f"coalesce(sum(if(direction = '{direction}', {name}, NULL)), 0) AS {direction}_{name}"
        )
        for direction in ("in", "out")
        for name in limb_names
    ]
    legs = explode_legs(valid_transfers, "contract_address", *limbs).where(
        F.col("user_address").isNotNull()
    )
    totals = legs.groupBy("contract_address", "user_address").agg(*limb_sums)
    return totals.select(
        "contract_address",
        "user_address",
        join_limbs([F.col(f"in_{name}") for name in limb_names]).alias("received"),
        join_limbs([F.col(f"out_{name}") for name in limb_names]).alias("sent"),
        join_limbs([F.expr(f"in_{name} - out_{name}") for name in limb_names]).alias(
            "net"
        ),
    )


def summarize_lending_activity(events: DataFrame) -> DataFrame:
    """Aggregate lending event counts, pool counts, amounts and time range per wallet, asset and event type."""
    columns = [
        "_id",
        "wallet",
        "reserve",
        "event_type",
        "contract_address",
        "amount",
        "block_timestamp",
    ]
    deduplicated = events.where(F.col("wallet").isNotNull()).select(columns).distinct()
    finite_amount = finite_or_null(F.col("amount"))
    return deduplicated.groupBy(
        "wallet", "reserve", ascii_upper(F.col("event_type")).alias("event_type")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("contract_address").alias("pools"),
        F.sum(finite_amount).alias("total_amount"),
        F.max(finite_amount).alias("max_amount"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
