"""Ingest document collections, raw CSV lines and raw JSON dumps, quarantining malformed records."""

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.chains import EXTRACT_CHAIN_IDS
from chainsieve.functions.json_values import member_count
from chainsieve.operators import ingest, wallets
from chainsieve.schemas import CHAIN, TRANSACTION_EXPORT, make_schema
from chainsieve.sources.headers import HeadedFiles
from chainsieve.sources.origins import Source
from chainsieve.sources.scratch import resolve_output_folder
from chainsieve.sources.tables import (
    CHAIN_FOLDER_PREFIX,
    read_table,
    replace_table,
    table_path,
)

logger = logging.getLogger(__name__)


def import_table(
    spark: SparkSession,
    table: str,
    output_dir: str,
    path: str | None = None,
    source_format: str = "json",
    options: Mapping[str, str] | None = None,
    chain: str | None = None,
) -> DataFrame:
    """Import a source table into the data directory ``output_dir``, overwriting any previous import.

    The source may be JSON Lines, CSV exports, a database or any connector available to Spark; ``options`` are passed
    to its reader. Missing fields and type mismatches become null, and unknown fields are dropped. Malformed documents
    are written to ``broken_documents/<table>``. Transactions stored in one source per chain are imported one ``chain``
    at a time.
    """
    source = Source(source_format, path, options or {}, chain)
    partition_suffix = f"/{CHAIN_FOLDER_PREFIX}{quote(chain, safe='')}" if chain else ""
    if (malformed_df := source.broken_documents(spark, table)) is not None:
        replace_table(
            malformed_df, f"{output_dir}/broken_documents/{table}{partition_suffix}"
        )
    replace_table(
        source.read(spark, table), table_path(output_dir, table) + partition_suffix
    )
    return read_table(spark, output_dir, table)


def load_transactions_by_header(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in each ``chain=<name>`` directory, matching columns by header name rather than position.

    The export fields are written to the ``block_transactions`` table in ``output_dir``. Files missing any of the
    five columns required for features are skipped and reported in ``refused_files``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    files = HeadedFiles(spark, csv_dir, ingest.NEEDED_FIELDS)
    if rejected_count := replace_table(
        files.refused(), f"{output_dir}/refused_files"
    ).count():
        logger.warning(
            "%d files lack needed columns; see %s/refused_files",
            rejected_count,
            output_dir,
        )
    raw_df = files.read(
        {name: name for name in make_schema(CHAIN, TRANSACTION_EXPORT).names}
    )
    typed_df = raw_df.withColumns(ingest.cast_export_fields(F.col))
    return replace_table(
        typed_df, table_path(output_dir, "block_transactions"), ["chain"]
    )


def ingest_transaction_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw transaction lines and return each with its status and fields.

    Valid rows are written to ``transactions``, partitioned by chain, and malformed lines to ``malformed_lines``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    parsed_df = ingest.parse_transaction_lines(
        read_table(spark, data_dir, "transaction_lines")
    )
    replace_table(
        ingest.select_valid_rows(parsed_df), f"{output_dir}/transactions", ["chain"]
    )
    replace_table(ingest.malformed_lines(parsed_df), f"{output_dir}/malformed_lines")
    return parsed_df.drop("line")


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each chain's raw transaction CSV from all of its values."""
    return ingest.infer_column_types(read_table(spark, data_dir, "transaction_lines"))


def extract_wallet_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chain_ids: Sequence[str] = EXTRACT_CHAIN_IDS,
) -> DataFrame:
    """Extract wallets from raw dumps and return a summary of each. A key with a null value counts as present.

    Typed documents are written to ``wallet_documents``, and bodies that are not JSON objects to ``unreadable_dumps``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    dumps = read_table(spark, data_dir, "wallet_documents")
    replace_table(wallets.unreadable_dumps(dumps), f"{output_dir}/unreadable_dumps")
    documents = replace_table(
        wallets.select_wallet_documents(dumps, chain_ids),
        f"{output_dir}/wallet_documents",
    )
    return documents.select(
        "dump_id",
        "_id",
        "chain_id",
        "address",
        "balance_in_usd",
        member_count(F.col("daily_all_transactions")).alias("active_days"),
        member_count(F.col("balance_change_logs")).alias("balance_changes"),
    )


def wallet_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types found in raw wallet documents, and report which fields the export drops."""
    return wallets.profile_document_fields(
        read_table(spark, data_dir, "wallet_documents")
    )


JOBS = [
    import_table,
    load_transactions_by_header,
    ingest_transaction_lines,
    infer_csv_column_types,
    extract_wallet_documents,
    wallet_document_fields,
]
