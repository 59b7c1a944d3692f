"""Cast, clean and validate transactions, and explode them into sender and receiver legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.addresses import (
    fold_address,
    is_normalized_address,
    is_missing_receiver,
)
from chainsieve.functions.numbers import finite_number
from chainsieve.functions.times import iso_seconds, iso_text, utc_date

PARTY_COLUMNS = ("from_address", "to_address")


def amount() -> Column:
    """Parse ``value`` as a number, aliased as ``amount``."""
    return finite_number(F.col("value")).alias("amount")


def succeeded() -> Column:
    """Return whether a transaction's receipt reports success."""
    return F.col("receipt_status") == 1


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per transaction, with ``chain``, ``_id`` and the given columns.

    Duplicates are identical in every column, so a plain distinct removes them, and does so before the shuffle.
    """
    return transactions.select("chain", "_id", *columns).distinct()


def explode_legs(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each transaction into two legs with ``direction``, ``user_address``, ``counterparty`` and ``columns``.

    The sender's leg has direction ``out`` and the receiver's has ``in``.
    """
    legs = F.expr(
        "inline(array(struct('out' AS direction, from_address AS user_address, to_address AS counterparty),"
        " struct('in' AS direction, to_address AS user_address, from_address AS counterparty)))"
    )
    return (
        transactions.select(*PARTY_COLUMNS, *columns)
        .select("*", legs)
        .drop(*PARTY_COLUMNS)
    )


def is_first_leg() -> Column:
    """Return true for all but the incoming leg of a self-transfer, so a transaction counts once per address."""
    return (F.col("direction") == "out") | ~F.col("user_address").eqNullSafe(
        F.col("counterparty")
    )


def explode_parties(transactions: DataFrame, *group_columns: str) -> DataFrame:
    """Explode each transaction into a sender row and a receiver row, with ``group_columns`` and ``user_address``."""
    return transactions.select(
        *group_columns, F.explode(F.array(*PARTY_COLUMNS)).alias("user_address")
    )


def get_distinct_addresses(transactions: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct senders and receivers of each group as ``user_address``, including null."""
    return explode_parties(transactions, *group_columns).distinct()


def cast_transactions(transactions: DataFrame) -> DataFrame:
    """Cast amounts and gas to numbers, convert times to UTC, and add the block-to-storage delay in seconds."""
    typed = transactions.select(
        "chain",
        "_id",
        amount(),
        finite_number(F.col("gas")).alias("gas"),
        finite_number(F.col("gas_price")).alias("gas_price"),
        iso_text(F.col("block_timestamp")).alias("block_time"),
        iso_seconds(F.col("item_timestamp")).alias("stored_at"),
        "block_timestamp",
    )
    return typed.withColumn(
        "delay_seconds", F.try_subtract("stored_at", "block_timestamp")
    ).drop("block_timestamp")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Return deduplicated successful transactions with normalized addresses."""
    normalized_parties = [
        fold_address(F.col(party)).alias(party) for party in PARTY_COLUMNS
    ]
    return deduplicate_transactions(
        transactions.where(succeeded()), *normalized_parties, "value", "block_timestamp"
    )


def build_quality_report(transactions: DataFrame) -> DataFrame:
    """Count rows and each data quality issue that distorts the features, per chain and UTC day."""
    sender = F.col("from_address")
    receiver = F.col("to_address")
    issue_flags = {
        "failed": F.col("receipt_status") == 0,
        "no_receipt": F.col("receipt_status").isNull(),
        "no_receiver": is_missing_receiver(receiver),
        "odd_address": ~is_normalized_address(sender)
        | ~(is_normalized_address(receiver) | is_missing_receiver(receiver)),
        "bad_amount": finite_number(F.col("value")).isNull(),
    }
    with_flags = transactions.withColumns(
        {"block_date": utc_date(F.col("block_timestamp")), **issue_flags}
    )
    return with_flags.groupBy("chain", "block_date").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("_id")).alias("extra_copies"),
        *(F.count_if(name).alias(name) for name in issue_flags),
    )
