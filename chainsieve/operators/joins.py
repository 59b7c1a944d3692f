"""Join helpers for large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from chainsieve.session import get_max_task_rows
from chainsieve.sources.scratch import Measured, as_dataframe, materialize

SALT = "salt"
SLICES = "slices"

# Expected number of sampled rows per full task when detecting hot keys.
SAMPLED_ROWS_PER_TASK = 100

# Keys ranked below this limit hold too small a share of the rows to be worth salting. Keys are
# stored as hashes, so this also caps the broadcast hot key table at a few megabytes.
MAX_HOT_KEYS = 100_000


class HotKeys:
    """Keys that exceed the per-task row limit, with the number of salt buckets (``slices``) each one needs.

    Hot keys are estimated from a sample and materialized, so both sides of a join see the same set. The estimate
    only affects load balancing, never the result.
    """

    def __init__(self, rows: DataFrame | Measured, keys: Sequence[str]):
        df = as_dataframe(rows)
        max_task_rows = get_max_task_rows(df.sparkSession)
        self._busiest = None
        if isinstance(rows, Measured) and rows.rows <= max_task_rows:
            return
        self._key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / max_task_rows)
        sample_by_key = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(self._key_hash.alias("key_hash"))
        )
        bucket_counts = sample_by_key.agg(
            F.ceil(F.count("*") / (fraction * max_task_rows)).alias(SLICES)
        )
        self._busiest = materialize(
            bucket_counts.where(F.col(SLICES) > 1)
            .orderBy(F.desc(SLICES))
            .limit(MAX_HOT_KEYS)
        )

    def __bool__(self) -> bool:
        return self._busiest is not None and self._busiest.rows > 0

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``slices``, the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        if not self:
            return df.withColumn(SLICES, F.lit(1))
        joined = df.join(
            F.broadcast(self._busiest.df), self._key_hash == F.col("key_hash"), "left"
        )
        return joined.select(*df.columns, F.coalesce(SLICES, F.lit(1)).alias(SLICES))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column that distributes the rows of each hot key across its salt buckets.

        The salt must be deterministic across task retries, so it hashes the partition ID, which separates duplicate
        rows, and the integral and string columns. Floating-point columns are excluded as their last bits may vary.
        """
        hash_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
        salt = (
            F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), SLICES)
            if self
            else F.lit(0)
        )
        return self.with_slices(df).withColumn(SALT, salt).drop(SLICES)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per ``salt`` value that `spread` can assign to it."""
        salt = F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1)) if self else F.lit(0)
        return self.with_slices(df).withColumn(SALT, salt).drop(SLICES)


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | Measured | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but without broadcasting: shuffle both sides and salt the hot keys."""
    hot_keys = HotKeys(facts if like is None else like, on)
    if not hot_keys:
        return facts.join(lookup_table, list(on), how)
    return (
        hot_keys.spread(facts)
        .join(hot_keys.replicate(lookup_table), [*on, SALT], how)
        .drop(SALT)
    )


def lookup_join(
    facts: DataFrame,
    lookup_table: Measured,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | Measured | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a lookup table with few rows per key (inner, left, semi or anti join).

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, with hot keys salted.
    Detecting hot keys requires a scan of ``facts``, or of ``like``, a cheaper dataset with a similar key distribution.
    The salt hashes every integral and string column of ``facts``, so prune unused columns first.
    """
    if lookup_table.is_small:
        return facts.join(lookup_table.joinable, list(on), how)
    return salted_join(facts, lookup_table.df, on, how, like)


def assign_ordered_ids(df: DataFrame, *sort_columns: str) -> Measured:
    """Materialize the rows with a unique ``id`` that increases in sort order. The sort key must be unique."""
    return materialize(
        df.orderBy(*sort_columns).withColumn("id", F.monotonically_increasing_id())
    )
