"""Exact quantiles for groups of any size, and quantile-based outlier labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.numbers import finite_or_null
from chainsieve.operators.joins import lookup_join
from chainsieve.session import get_max_task_rows
from chainsieve.sources.scratch import Measured, materialize

# Expected fraction of outliers in each group, and the label values.
CONTAMINATION = 0.01
OUTLIER = -1
INLIER = 1

HISTOGRAM_BINS = 16384

# Number of scalar values that count as one row towards the per-task row limit.
VALUES_PER_ROW = 5


def _narrow_search_ranges(
    values: DataFrame, search_ranges: Measured, by: str
) -> Measured:
    """Narrow each search range ``[low, high]`` to the histogram bin containing the value at its ``rank``."""
    search_keys = [by, "fraction", "weight", "is_upper", "rank"]
    in_range = lookup_join(values, search_ranges, [by]).where(
        "value BETWEEN low AND high"
    )
    bin_idx = F.expr(
        f"floor(try_divide(value - low, high - low) * {HISTOGRAM_BINS}) AS bin"
    )
    bins = in_range.groupBy(*search_keys, bin_idx).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(search_keys).orderBy("bin")
    ) - F.col("size")
    ranked = bins.withColumn("rank", F.col("rank") - preceding_count)
    return materialize(ranked.where("rank >= 0 AND rank < size").drop("bin", "size"))


def exact_quantiles(
    table: Measured, by: str, column: str, fractions: Sequence[float]
) -> DataFrame:
    """Return ``by``, ``fraction`` and the linearly interpolated ``quantile`` of a column's finite values.

    Spark's built-in percentile holds an entire group in one task, so it is only used when the table fits in one.
    For larger tables, the two values around each quantile are found by iterative histogram refinement, which
    shuffles only the bins. Three passes are enough for billions of scores.
    """
    values = table.df.select(by, finite_or_null(F.col(column)).alias("value")).where(
        "value IS NOT NULL"
    )
    fractions_col = F.lit([float(fraction) for fraction in fractions])
    if table.rows <= VALUES_PER_ROW * get_max_task_rows(values.sparkSession):
        quantiles = values.groupBy(by).agg(
            fractions_col.alias("fraction"),
            F.percentile("value", fractions_col).alias("quantile"),
        )
        return quantiles.select(by, F.inline(F.arrays_zip("fraction", "quantile")))
    group_stats = values.groupBy(by).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    target_ranks = group_stats.withColumn(
        "fraction", F.explode(fractions_col)
    ).withColumn("place", F.expr("(size - 1) * fraction"))
    search_ranges = materialize(
        target_ranks.selectExpr(
            by,
            "fraction",
            "place - floor(place) AS weight",
            "stack(2, false, floor(place), true, ceil(place)) AS (is_upper, rank)",
            "low",
            "high",
        )
    )
    while not search_ranges.df.where("low < high").isEmpty():
        search_ranges = _narrow_search_ranges(values, search_ranges, by)
    interpolated = F.expr("min(low) + weight * (max(low) - min(low)) AS quantile")
    return (
        search_ranges.df.groupBy(by, "fraction", "weight")
        .agg(interpolated)
        .drop("weight")
    )


def inlier_fraction(contamination: float) -> float:
    """Validate ``contamination`` and return ``1 - contamination``, the quantile level of the outlier threshold."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )
    return round(1 - contamination, 12)


def thresholds(
    scores: Measured, by: str, column: str, contamination: float = CONTAMINATION
) -> Measured:
    """Compute each group's outlier ``threshold`` as the ``1 - contamination`` quantile of its scores."""
    quantiles = exact_quantiles(scores, by, column, [inlier_fraction(contamination)])
    return materialize(quantiles.select(by, F.col("quantile").alias("threshold")))


def label(score: Column, threshold: Column) -> Column:
    """Return `OUTLIER` if the score is strictly above the threshold, `INLIER` if not, and null if either is null."""
    return F.when(score > threshold, OUTLIER).when(score <= threshold, INLIER)


def label_outliers(
    scores: DataFrame,
    group_thresholds: Measured,
    by: str,
    column: str,
    margin: float = 1.0,
) -> DataFrame:
    """Add each group's ``threshold`` and a ``label``. Outliers must exceed ``margin`` times the threshold."""
    return lookup_join(scores, group_thresholds, [by], "left").withColumn(
        "label", label(F.col(column), F.col("threshold") * margin)
    )


def count_labels(labelled: DataFrame, by: str) -> DataFrame:
    """Count the addresses, inliers and outliers in each group."""
    return labelled.groupBy(by).agg(
        F.count("*").alias("addresses"),
        F.count_if(F.col("label") == INLIER).alias("inliers"),
        F.count_if(F.col("label") == OUTLIER).alias("outliers"),
    )
