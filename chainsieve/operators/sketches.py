"""Approximate aggregations in bounded memory, using Spark's mergeable sketches.

Distinct counts use theta sketches. These keep the smallest hashes of a set, so they are exact for small sets
and, unlike Spark's HyperLogLog sketches, give the same estimate regardless of row order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.times import utc_date
from chainsieve.operators.detection.quantiles import inlier_fraction
from chainsieve.operators.detection.scaling import feature_name
from chainsieve.operators.transactions import explode_legs

# Sketches of 2^12 and 2^14 hashes have standard errors of 1.6% and 0.8%.
DEGREE_SKETCH_BITS = 12
DAILY_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Input partitions are distributed across this many frequent-item sketches per group, so no single task merges them all.
# A sketch's count error is under 0.03% of its rows, and any unreported item accounts for under 0.06% of them.
ITEM_SKETCHES = 256
ITEMS_TRACKED = 10_000
ITEMS_REPORTED = 4_000


def _distinct_sketch(address: Column, bits: int) -> Column:
    # Hash first because the sketch ignores empty strings, which count as addresses here.
    return F.theta_sketch_agg(F.when(address.isNotNull(), F.xxhash64(address)), bits)


def estimate_unique_degrees(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct incoming and outgoing counterparties of each address."""
    estimates = [
        F.theta_sketch_estimate(
            _distinct_sketch(
                F.when(F.col("direction") == direction, F.col("counterparty")),
                DEGREE_SKETCH_BITS,
            )
        ).alias(f"unique_{direction}")
        for direction in ("in", "out")
    ]
    legs = explode_legs(transactions, "chain").where(F.col("user_address").isNotNull())
    degrees = legs.groupBy("user_address", "chain").agg(*estimates)
    return degrees.select("chain", "user_address", "unique_in", "unique_out")


def build_daily_address_sketches(transactions: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of active addresses per chain and UTC day."""
    legs = explode_legs(
        transactions, "chain", utc_date(F.col("block_timestamp")).alias("block_date")
    )
    sketch = _distinct_sketch(F.col("user_address"), DAILY_SKETCH_BITS).alias("sketch")
    return (
        legs.where(F.col("block_date").isNotNull())
        .groupBy("chain", "block_date")
        .agg(sketch)
    )


def estimate_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active addresses for each day with a sketch, using only the sketches."""
    expanded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    estimates = expanded_sketches.groupBy(
        "chain", F.date_add("block_date", F.col("age")).alias("block_date")
    ).agg(
        F.max(F.when(F.col("age") == 0, F.theta_sketch_estimate("sketch"))).alias(
            "active_day"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", DAILY_SKETCH_BITS)).alias(
            "active_week"
        ),
    )
    return estimates.where(F.col("active_day").isNotNull())


def estimate_busiest_addresses(
    transactions: DataFrame, min_share: float = 0.0044
) -> DataFrame:
    """Find heavy hitters: addresses estimated to have at least ``min_share`` of a chain's rows in one direction.

    Counts are overestimated by at most 0.03% of the rows and underestimated by at most 0.06%, so the default reports
    every address with a share of at least 0.5% and none below 0.4%.
    """
    legs = explode_legs(transactions, "chain").where(F.col("user_address").isNotNull())
    partial_top_k = (
        legs.withColumn("sketch_number", F.spark_partition_id() % ITEM_SKETCHES)
        .groupBy("chain", "direction", "sketch_number")
        .agg(
            F.expr(
                f"approx_top_k(user_address, {ITEMS_REPORTED}, {ITEMS_TRACKED}) AS items"
            ),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "total_rows", F.sum("rows").over(Window.partitionBy("chain", "direction"))
        )
    )
    item_counts = partial_top_k.selectExpr(
        "chain", "direction", "total_rows", "inline(items) AS (user_address, rows)"
    )
    estimates = item_counts.groupBy("chain", "direction", "user_address").agg(
        F.sum("rows").alias("estimated_rows"), F.max("total_rows").alias("total_rows")
    )
    return estimates.where(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def estimate_feature_quantiles(
    vectors: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """Estimate the given quantiles per chain and feature, with a rank error of at most 0.01%."""
    values = vectors.select("chain", F.posexplode("vector").alias("position", "value"))
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    summaries = values.groupBy("chain", "position").agg(
        F.count("*").alias("addresses"),
        F.lit(list(per_milles)).alias("per_mille"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimate"
        ),
    )
    quantiles = summaries.select(
        "chain",
        "position",
        "addresses",
        F.inline(F.arrays_zip("per_mille", "estimate")),
    )
    return quantiles.select(
        "chain",
        feature_name("position").alias("feature"),
        "per_mille",
        "addresses",
        "estimate",
    )


def estimate_thresholds(
    scores: DataFrame, group_column: str, contamination: float
) -> DataFrame:
    """Estimate each group's score ``threshold`` in a single pass, with a rank error of at most 0.01%."""
    threshold = F.percentile_approx(
        "score", inlier_fraction(contamination), QUANTILE_ACCURACY
    )
    return scores.groupBy(group_column).agg(threshold.alias("threshold"))
