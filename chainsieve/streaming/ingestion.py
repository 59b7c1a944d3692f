"""Ingest raw transaction CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators import ingest
from chainsieve.schemas import CHAIN, TRANSACTION_EXPORT, make_schema
from chainsieve.sources.daily import DailyTable
from chainsieve.sources.lines import LINES_SCHEMA, scan_lines
from chainsieve.sources.scratch import materialize
from chainsieve.streaming.runner import Pace, RunningJob

INGESTED_SCHEMA = make_schema(CHAIN, TRANSACTION_EXPORT)


def stream_ingest_transaction_files(
    spark: SparkSession, csv_dir: str, output_dir: str, pace: Pace = Pace()
) -> RunningJob:
    """Stream deduplicated rows from the ``chain=<name>`` partitions of ``csv_dir`` into ``transactions``.

    Rows are duplicates if all their parsed fields are equal, regardless of quoting. Malformed lines are quarantined
    in ``malformed_lines``, deduplicated per file.
    """
    transactions = DailyTable(
        spark,
        f"{output_dir}/transactions",
        INGESTED_SCHEMA,
        "block_timestamp",
        INGESTED_SCHEMA.names,
    )
    quarantine = DailyTable(
        spark,
        f"{output_dir}/malformed_lines",
        LINES_SCHEMA,
        "written_at",
        ["source_file", "line"],
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            ingest.clear_valid_raw_text(ingest.parse_transaction_lines(lines))
        ).df
        quarantine.add(ingest.malformed_lines(parsed))
        transactions.add(ingest.select_valid_rows(parsed))

    return RunningJob(
        pace.start(scan_lines(pace.reader(spark), csv_dir), ingest_batch, output_dir),
        transactions.read,
    )


JOBS = [stream_ingest_transaction_files]
