"""Shared streaming helpers for reading a landing directory and processing micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from chainsieve.schemas import TABLES
from chainsieve.sources.scratch import short_lived_tables


@dataclass(frozen=True)
class Pace:
    """Maximum files per batch and trigger interval. With no interval, a job processes available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read(self, spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
        """Stream Parquet files from a landing directory using a source table's declared schema."""
        return (
            self.reader(spark)
            .schema(TABLES[table_name])
            .option("recursiveFileLookup", True)
            .parquet(landing_dir)
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``output_dir``.

        A restart may replay the last batch, so it must be idempotent. Intermediate tables are deleted after each batch.
        """

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with short_lived_tables(stream.sparkSession):
                process_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def batch_name(batch_id: int) -> str:
    """Return the name that identifies a batch in the journal."""
    return f"batch-{batch_id}"
