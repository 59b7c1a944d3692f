"""File-based outbox from which an external consumer reads alerts for delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.schemas import LONG, make_schema
from chainsieve.sources.files import Folder
from chainsieve.sources.tables import empty_table


class Outbox:
    """Immutable Parquet partitions named ``batch_id=<number>``, each published atomically.

    A consumer only needs to track the last batch ID it processed. Each outbox supports a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def __contains__(self, batch_id: int) -> bool:
        return f"batch_id={batch_id}" in self.folder

    def write_batch(self, alerts: DataFrame, batch_id: int) -> None:
        """Publish alerts under an unused batch ID."""
        with self.folder.publish(f"batch_id={batch_id}") as staging_path:
            alerts.write.parquet(staging_path, mode="append")

    def post(self, alerts: DataFrame, keys: Sequence[str], time_column: str) -> None:
        """Publish the alerts whose ``keys`` appear in no earlier batch as the next batch.

        Duplicate alerts have the same ``time_column`` value, so Parquet can skip batches outside the time range.
        """
        if existing_batch_ids := self.folder.numbers("batch_id"):
            min_time, max_time = alerts.agg(
                F.min(time_column), F.max(time_column)
            ).first()
            published = self.read(alerts.schema).where(
                F.col(time_column).between(min_time, max_time)
                | F.col(time_column).isNull()
            )
            alerts = alerts.join(published, list(keys), "left_anti").select(
                alerts.columns
            )
        self.write_batch(alerts, max(existing_batch_ids, default=-1) + 1)

    def read(self, schema: StructType) -> DataFrame:
        """Read all published alerts with their ``batch_id``."""
        schema = make_schema(schema, batch_id=LONG)
        if not self.folder.numbers("batch_id"):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder.path)
