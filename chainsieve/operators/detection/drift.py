"""Measure feature drift between two periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.operators.detection.scaling import feature_name


def compute_feature_drift(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Compute ``drift`` per chain and feature between two tables of feature vectors; null if either has no addresses.

    Features span dozens of orders of magnitude, so values are binned by sign and power of two, with a separate bin
    for zero. Drift is the total variation distance between the two histograms: the fraction of addresses, from 0 to
    1, that would have to change bins for the distributions to match.
    """
    combined = earlier_df.withColumn("is_later", F.lit(False)).unionByName(
        later_df.withColumn("is_later", F.lit(True))
    )
    feature_values = combined.select(
        "chain", "is_later", F.posexplode("vector").alias("position", "value")
    )
    bin_counts = feature_values.groupBy(
        "chain", "position", F.signum("value"), F.rint(F.log2(F.abs("value")))
    ).agg(
        F.count_if(~F.col("is_later")).alias("earlier"),
        F.count_if("is_later").alias("later"),
    )
    feature_window = Window.partitionBy("chain", "position")
    period_totals = {
        f"{period}_addresses": F.sum(period).over(feature_window)
        for period in ("earlier", "later")
    }
    frequency_diff = F.abs(
        F.try_divide("earlier", "earlier_addresses")
        - F.try_divide("later", "later_addresses")
    )
    return (
        bin_counts.withColumns(period_totals)
        .groupBy("chain", feature_name("position").alias("feature"), *period_totals)
        .agg((F.sum(frequency_diff) / 2).alias("drift"))
    )
