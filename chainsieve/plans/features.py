"""Jobs that compute behavioural features for every address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.functions.times import week_start
from chainsieve.operators import enrichment, features, flows, gaps, ingest, transactions
from chainsieve.schemas import ADDRESS_FEATURES
from chainsieve.sources.csv_files import ChainFiles
from chainsieve.sources.headers import first_lines, missing_columns
from chainsieve.sources.lines import discover_chains, scan_lines
from chainsieve.sources.scratch import resolve_output_folder, materialize
from chainsieve.sources.tables import read_table, replace_table


def feature_files(spark: SparkSession, path: str) -> ChainFiles:
    """Return a folder's ``features_<chain>.csv`` files. Addresses are parsed per line, so have no line breaks."""
    return ChainFiles(spark, path, "features", line_breaks=False)


def address_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 17 features of every address on every chain and overwrite the ``address_features`` table."""
    features_df = features.address_features(
        read_table(spark, data_dir, "block_transactions")
    )
    return replace_table(
        features_df,
        f"{resolve_output_folder(spark, output_dir)}/address_features",
        ["chain"],
    )


def address_features_from_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one ``features_<name>.csv`` from the raw files in each ``chain=<name>`` partition of ``csv_dir``.

    A file that starts with its own header is parsed using that header, and rejected if a required column is missing;
    all other files use the ten-column export schema. Headers and blank lines may appear anywhere; malformed lines are
    quarantined in ``malformed_lines``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    layouts = materialize(
        ingest.detect_nonstandard_layouts(first_lines(spark, csv_dir))
    )
    invalid_layouts = layouts.df.select(
        "source_file", missing_columns(ingest.NEEDED_FIELDS)
    ).where("size(missing_columns) > 0")
    if layouts.rows and (first_invalid := invalid_layouts.first()):
        raise ValueError(
            f"{first_invalid.source_file} lacks the columns {first_invalid.missing_columns}"
        )
    parsed = materialize(
        ingest.clear_valid_raw_text(
            ingest.parse_by_layout(scan_lines(spark.read, csv_dir), layouts)
        )
    ).df
    replace_table(ingest.malformed_lines(parsed), f"{output_dir}/malformed_lines")
    files = feature_files(spark, output_dir)
    files.publish(
        features.address_features(ingest.select_valid_rows(parsed)),
        chains=discover_chains(spark, csv_dir),
    )
    return files.read(ADDRESS_FEATURES)


def clean_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features from successful, deduplicated transactions with normalized addresses."""
    cleaned = transactions.clean_transactions(
        read_table(spark, data_dir, "block_transactions")
    )
    return features.compute_non_null_address_features(cleaned)


def weekly_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each week (Monday to Sunday, UTC) to track changes in behaviour."""
    with_week_start = read_table(spark, data_dir, "block_transactions").withColumn(
        "week_start", week_start(F.col("block_timestamp"))
    )
    return features.compute_non_null_address_features(
        with_week_start.where(F.col("week_start").isNotNull()), ["chain", "week_start"]
    )


def token_transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features of every sender and receiver of each token."""
    return features.compute_token_features(
        read_table(spark, data_dir, "token_transfers")
    )


def address_direction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, time span and longest gap underlying the rate and velocity features, preserving nulls."""
    totals = features.compute_direction_totals(
        features.compute_minute_stats(read_table(spark, data_dir, "block_transactions"))
    )
    metric_cols = [
        "tx_count",
        "distinct_timestamps",
        "total_amount",
        "first_seen",
        "last_seen",
        "max_gap_seconds",
    ]
    return totals.where(F.col("user_address").isNotNull()).select(
        "chain", "user_address", "direction", *metric_cols
    )


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute the seconds since its sender last sent and since its receiver last received."""
    return gaps.compute_transaction_gaps(
        read_table(spark, data_dir, "block_transactions")
    )


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transaction fields to numbers and UTC times, and compute each record's ingestion delay."""
    return transactions.cast_transactions(
        read_table(spark, data_dir, "block_transactions")
    )


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, failed transactions and invalid fields per chain and day."""
    return transactions.build_quality_report(
        read_table(spark, data_dir, "block_transactions")
    )


def counterparty_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into weighted sender-to-receiver edges and flag reciprocal pairs."""
    return flows.build_counterparty_edges(
        read_table(spark, data_dir, "block_transactions")
    )


def address_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's net flow, including fees."""
    return flows.compute_net_flows(read_table(spark, data_dir, "block_transactions"))


def token_exact_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each holder's inflow and outflow of each token without loss of precision."""
    return flows.compute_exact_token_balances(
        read_table(spark, data_dir, "token_transfers")
    )


def lending_wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each wallet's deposits, loans and other lending events per asset."""
    return flows.summarize_lending_activity(
        read_table(spark, data_dir, "lending_events")
    )


def enrich_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each transaction with the contract it called and its token transfers and lending events, valued in USD.

    The result overwrites ``enriched_transactions``. Transfers and events with no matching transaction are written
    to ``unmatched_transfers`` and ``unmatched_events``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table_names = (
        "block_transactions",
        "token_transfers",
        "lending_events",
        "tokens",
        "smart_contracts",
    )
    transactions_df, transfers, events, tokens, contracts = (
        read_table(spark, data_dir, name) for name in table_names
    )
    replace_table(
        enrichment.find_orphan_events(transfers, transactions_df),
        f"{output_dir}/unmatched_transfers",
    )
    replace_table(
        enrichment.find_orphan_events(events, transactions_df),
        f"{output_dir}/unmatched_events",
    )
    enriched = enrichment.enriched(
        transactions_df, transfers, events, tokens, contracts
    )
    return replace_table(enriched, f"{output_dir}/enriched_transactions", ["chain"])


JOBS = [
    address_features,
    address_features_from_csv,
    clean_address_features,
    weekly_address_features,
    token_transfer_features,
    address_direction_totals,
    transaction_gaps,
    typed_transactions,
    transaction_quality_report,
    counterparty_edges,
    address_net_flow,
    token_exact_balances,
    lending_wallet_activity,
    enrich_transactions,
]
