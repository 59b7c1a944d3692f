"""Compute the time since each party's previous transaction."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.times import HOUR, floor_to
from chainsieve.operators.joins import SALT, SLICES, HotKeys
from chainsieve.operators.transactions import explode_legs
from chainsieve.session import get_shuffle_partitions
from chainsieve.sources.scratch import materialize

KEYS = ["user_address", "chain", "direction"]

# No data is replicated per salt here, so many small partitions are cheap and balance the load across tasks.
SALTS_PER_SLICE = 10


def _compute_partial_gaps(
    df: DataFrame, *subpartition_columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Compute gaps within each subpartition of a key, returning the resolved rows and the unresolved first rows.

    Each first row represents its subpartition in the next step, with the subpartition's last timestamp as ``until``.
    """
    window = Window.partitionBy(*KEYS, *subpartition_columns).orderBy(
        "block_timestamp", "_id"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Pin the partition count: duplicates compress so well that size-based coalescing would merge them into one task.
    with_gaps = df.repartition(
        get_shuffle_partitions(df.sparkSession), *KEYS, *subpartition_columns
    ).select(
        *KEYS,
        "_id",
        "block_timestamp",
        F.try_subtract("block_timestamp", F.lag("until").over(window)).alias(
            "gap_seconds"
        ),
        F.max("until").over(unbounded_window).alias("until"),
        F.lag(F.lit(False), 1, True).over(window).alias("is_first"),
    )
    return with_gaps.where(~F.col("is_first")), with_gaps.where("is_first").drop(
        "gap_seconds", "is_first"
    )


def _assign_round_robin_salt(hot_rows: DataFrame) -> DataFrame:
    """Assign ``salt`` round-robin to split even adjacent duplicates, and materialize it so retries cannot change it."""
    return materialize(
        hot_rows.withColumn(
            SALT, F.monotonically_increasing_id() % (SALTS_PER_SLICE * F.col(SLICES))
        )
    ).df


def compute_transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and non-null party, with the seconds since its previous one in that direction.

    Rows are ordered by timestamp, then ``_id``. The gap is null for the first row and for rows without a timestamp.
    Regular addresses need a single window. For hot addresses, gaps are computed first within salted partitions of
    each second and then within each hour, so only one row per hour reaches that window.
    """
    legs = explode_legs(transactions, "chain", "_id", "block_timestamp").where(
        F.col("user_address").isNotNull()
    )
    legs = legs.select(
        *KEYS, "_id", "block_timestamp", F.col("block_timestamp").alias("until")
    )
    gap_dfs = []
    if hot_keys := HotKeys(legs, KEYS):
        sliced_legs = hot_keys.with_slices(legs)
        is_hot = F.col(SLICES) > 1
        gaps_within_second, first_per_salt = _compute_partial_gaps(
            _assign_round_robin_salt(sliced_legs.where(is_hot)), "block_timestamp", SALT
        )
        gaps_within_hour, first_per_hour = _compute_partial_gaps(
            first_per_salt, floor_to(F.col("block_timestamp"), HOUR)
        )
        gap_dfs = [gaps_within_second, gaps_within_hour]
        legs = sliced_legs.where(~is_hot).drop(SLICES).unionByName(first_per_hour)

    window = Window.partitionBy(KEYS).orderBy("block_timestamp", "_id")
    gap_dfs.append(
        legs.withColumn(
            "gap_seconds",
            F.try_subtract("block_timestamp", F.lag("until").over(window)),
        )
    )
    columns = [
        "chain",
        "user_address",
        "direction",
        "_id",
        "block_timestamp",
        "gap_seconds",
    ]
    return reduce(DataFrame.union, (df.select(columns) for df in gap_dfs))
