"""Evaluate detectors against known risky addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.operators.detection.quantiles import OUTLIER
from chainsieve.sources.scratch import materialize

GROUP_KEYS = ["chain", "detector"]
COUNT_COLUMNS = ["addresses", "listed", "flagged", "hits"]


def _merge_score_ranges(score_ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge disjoint score ranges, adding to ``wins`` each pair of a listed and an unlisted address in a lower range."""
    preceding_window = (
        Window.partitionBy(*GROUP_KEYS, *extra_keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum(F.col("addresses") - F.col("listed")).over(preceding_window), F.lit(0)
    ).cast("double")
    updated_ranges = score_ranges.withColumn(
        "wins", F.col("wins") + F.col("listed") * negatives_below
    )
    sum_exprs = [F.sum(name).alias(name) for name in [*COUNT_COLUMNS, "wins"]]
    return updated_ranges.groupBy(*GROUP_KEYS, *extra_keys).agg(
        F.min("score").alias("score"), *sum_exprs
    )


def compute_detection_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and ROC AUC per chain and detector from ``score``, ``label`` and ``is_listed``.

    The AUC is exact, with ties counting as half. It is aggregated within range partitions of the score and then
    across partitions, so that no single task ranks a whole chain.
    """
    is_listed = F.col("is_listed")
    is_flagged = F.col("label") == OUTLIER
    count_exprs = [
        F.count("*"),
        F.count_if(is_listed),
        F.count_if(is_flagged),
        F.count_if(is_listed & is_flagged),
    ]
    score_counts = predictions.groupBy(*GROUP_KEYS, "score").agg(
        *(expr.alias(name) for expr, name in zip(count_exprs, COUNT_COLUMNS))
    )
    with_tie_credit = score_counts.withColumn(
        "wins", F.expr("listed / 2 * (addresses - listed)")
    )
    partitioned_counts = materialize(
        with_tie_credit.repartitionByRange(*GROUP_KEYS, "score").withColumn(
            "part", F.spark_partition_id()
        )
    )
    return _merge_score_ranges(
        _merge_score_ranges(partitioned_counts.df, "part")
    ).selectExpr(
        *GROUP_KEYS,
        *COUNT_COLUMNS,
        "try_divide(hits, flagged) AS flag_precision",
        "try_divide(hits, listed) AS flag_recall",
        "try_divide(wins, double(listed) * (addresses - listed)) AS roc_auc",
    )
