"""Deduplicated, append-only Parquet tables partitioned by day.

Rows with the same key are exact duplicates, so they share a timestamp. Deduplication therefore only needs a row's own
partition, and a batch reads no other days regardless of the length of the history. Files are never rewritten, and
adding rows is idempotent, so it is safe after a replay or a failure at any point. Assumes a single writer per table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.functions.times import DAY
from chainsieve.sources.files import Folder
from chainsieve.sources.scratch import materialize
from chainsieve.sources.tables import empty_table

# Days since the Unix epoch. To bound the number of partitions, null and pre-1970 timestamps go to day 0,
# and those from 2100 onwards are clamped to MAX_EPOCH_DAY.
PARTITION_COLUMN = "epoch_day"
MAX_EPOCH_DAY = 47_482


def _to_epoch_day(time_col: str) -> Column:
    return F.least(
        F.greatest(F.expr(f"{time_col} div {DAY}"), F.lit(0)), F.lit(MAX_EPOCH_DAY)
    )


def collect_day_partitions(df: DataFrame, time_col: str) -> set[int]:
    """Return the distinct day partitions for the epoch seconds in ``time_col``."""
    return set(df.agg(F.collect_set(_to_epoch_day(time_col))).first()[0])


class DailyTable:
    """A plain Parquet table with one ``epoch_day=<number>`` partition per day of ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_col: str,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._time = time_col
        self._keys = keys

    def days(self) -> list[int]:
        """List the existing day partitions."""
        return self._folder.numbers(PARTITION_COLUMN)

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the given day partitions, or all by default. Files in other partitions are not listed."""
        selected_days = (
            self.days() if days is None else set(days).intersection(self.days())
        )
        if not selected_days:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder / f"{PARTITION_COLUMN}={day}" for day in selected_days)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows not yet in the table. Duplicates are combined map-side, before the shuffle."""
        deduplicated = materialize(df.select(self._schema.names).distinct())
        join_key = F.struct(*self._keys).alias("_key")
        existing_keys = self.read(
            collect_day_partitions(deduplicated.df, self._time)
        ).select(join_key)
        if deduplicated.is_small:
            existing_keys = existing_keys.join(
                deduplicated.select(join_key).joinable, "_key", "left_semi"
            )
        return (
            deduplicated.df.select("*", join_key)
            .join(existing_keys, "_key", "left_anti")
            .drop("_key")
        )

    def append(self, new_df: DataFrame) -> None:
        """Append rows already known to be new. Each file is committed with an atomic rename."""
        partitioned_df = new_df.withColumn(
            PARTITION_COLUMN, _to_epoch_day(self._time)
        ).hint("rebalance", PARTITION_COLUMN)
        with self._folder.draft() as staging_dir:
            partitioned_df.write.parquet(
                staging_dir, mode="append", partitionBy=PARTITION_COLUMN
            )
            self._folder.absorb(staging_dir)

    def add(self, df: DataFrame) -> None:
        """Deduplicate the rows and append those not yet in the table."""
        self.append(self.unseen(df))
