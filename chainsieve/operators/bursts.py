"""Sessionize transactions into bursts: long runs of closely spaced transactions from the same sender."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.times import floor_to, shift_epoch
from chainsieve.operators.copies import first_per_key
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import LONG, STRING, make_schema
from chainsieve.sources.daily import DailyTable, collect_day_partitions
from chainsieve.sources.scratch import Measured, materialize

# Maximum gap between consecutive transactions in a burst, and minimum number of transactions per burst.
MAX_GAP_SECONDS = 300
MIN_TRANSACTIONS = 5

SENDER_KEYS = ["chain", "from_address"]
SENDS_SCHEMA = make_schema(
    chain=STRING,
    _id=STRING,
    from_address=STRING,
    to_address=STRING,
    block_timestamp=LONG,
)
BURSTS_SCHEMA = make_schema(
    chain=STRING,
    from_address=STRING,
    started_at=LONG,
    ended_at=LONG,
    tx_count=LONG,
    receivers=LONG,
)


def get_distinct_sends(transactions_df: DataFrame) -> DataFrame:
    """Return deduplicated `SENDS_SCHEMA` rows for transactions with a non-null sender and timestamp."""
    return (
        transactions_df.select(SENDS_SCHEMA.names)
        .dropna(subset=["from_address", "block_timestamp"])
        .distinct()
    )


def find_bursts(sends_df: DataFrame) -> DataFrame:
    """Find bursts in deduplicated sends and return them as `BURSTS_SCHEMA` rows.

    Sends within the same period of `MAX_GAP_SECONDS` always belong to the same run, so they are pre-aggregated. The
    window function then processes one row per period, regardless of the sender's volume.
    """
    bucketed_df = sends_df.withColumn(
        "period", floor_to(F.col("block_timestamp"), MAX_GAP_SECONDS)
    )
    periods_df = bucketed_df.groupBy(*SENDER_KEYS, "period").agg(
        F.min("block_timestamp").alias("first"),
        F.max("block_timestamp").alias("last"),
        F.count("*").alias("sends"),
    )
    sender_window = Window.partitionBy(SENDER_KEYS).orderBy("period")
    is_continuation = (
        F.try_subtract("first", F.lag("last").over(sender_window)) <= MAX_GAP_SECONDS
    )
    sessionized_df = (
        periods_df.withColumn(
            "opens_at", F.when(is_continuation, None).otherwise(F.col("first"))
        )
        .withColumn("started_at", F.max("opens_at").over(sender_window))
        .withColumn(
            "tx_count",
            F.sum("sends").over(Window.partitionBy(*SENDER_KEYS, "started_at")),
        )
    )
    burst_periods = materialize(
        sessionized_df.where(F.col("tx_count") >= MIN_TRANSACTIONS).select(
            *SENDER_KEYS, "period", "started_at"
        )
    )
    return (
        lookup_join(bucketed_df, burst_periods, [*SENDER_KEYS, "period"])
        .groupBy(*SENDER_KEYS, "started_at")
        .agg(
            F.max("block_timestamp").alias("ended_at"),
            F.count("*").alias("tx_count"),
            F.count_distinct("to_address").alias("receivers"),
        )
    )


def affected_spans(new_sends_df: DataFrame) -> Measured:
    """Return each sender's time range (``since`` to ``until``) that a burst must overlap to be affected by new sends."""
    since = shift_epoch(F.min("block_timestamp"), -MAX_GAP_SECONDS)
    until = shift_epoch(F.max("block_timestamp"), MAX_GAP_SECONDS)
    return materialize(
        new_sends_df.groupBy(SENDER_KEYS).agg(
            since.alias("since"), until.alias("until")
        )
    )


def recompute_bursts(
    spans: Measured, sends_table: DailyTable, existing_bursts_df: DataFrame
) -> DataFrame:
    """Return the recomputed bursts in the affected spans, plus those that no longer exist, flagged ``is_superseded``.

    Only one time range of each sender's history is used. It covers the sender's span, the existing bursts that
    overlap the span, and padding on both sides of the span for runs too short to qualify as a burst.
    """

    def filter_affected(bursts_df: DataFrame) -> DataFrame:
        return (
            lookup_join(bursts_df, spans, SENDER_KEYS)
            .where("ended_at >= since AND started_at <= until")
            .select(BURSTS_SCHEMA.names)
        )

    stale_df = filter_affected(existing_bursts_df)
    padding_seconds = (MIN_TRANSACTIONS - 2) * MAX_GAP_SECONDS
    padded_bounds = {
        "since": shift_epoch(F.col("since"), -padding_seconds),
        "until": shift_epoch(F.col("until"), padding_seconds),
    }
    ranges_df = spans.df.withColumns(padded_bounds).union(
        stale_df.select(*SENDER_KEYS, "started_at", "ended_at")
    )
    scan_ranges = materialize(
        ranges_df.groupBy(SENDER_KEYS).agg(
            F.min("since").alias("since"), F.max("until").alias("until")
        )
    )

    days = collect_day_partitions(
        scan_ranges.df.select(F.explode(F.array("since", "until")).alias("edge")),
        "edge",
    )
    sends_df = sends_table.read(range(min(days), max(days) + 1) if days else ())
    history_df = lookup_join(sends_df, scan_ranges, SENDER_KEYS).where(
        "block_timestamp BETWEEN since AND until"
    )
    recomputed_df = filter_affected(
        find_bursts(materialize(history_df.select(SENDS_SCHEMA.names)).df)
    )

    combined_df = recomputed_df.withColumn("is_superseded", F.lit(False)).union(
        stale_df.withColumn("is_superseded", F.lit(True))
    )
    return first_per_key(combined_df, [*SENDER_KEYS, "started_at"], "is_superseded")
