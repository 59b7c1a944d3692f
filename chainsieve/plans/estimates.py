"""Jobs that approximate metrics that are expensive to compute exactly on very large chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators import sketches
from chainsieve.operators.detection.density import (
    APPROXIMATE_SLACK,
    APPROXIMATE_STRIDE,
    label_by_density,
    local_outlier_factors,
)
from chainsieve.operators.detection.detector import forest_scores
from chainsieve.operators.detection.quantiles import CONTAMINATION, label_outliers
from chainsieve.operators.detection.scaling import build_feature_vectors, standardize
from chainsieve.operators.features import address_features
from chainsieve.plans.detection import load_chain_vectors
from chainsieve.sources.scratch import resolve_output_folder, materialize
from chainsieve.sources.tables import read_table, replace_table


def approx_unique_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each address's distinct counterparty count in bounded memory, even for high-degree addresses."""
    return sketches.estimate_unique_degrees(
        read_table(spark, data_dir, "block_transactions")
    )


def approx_active_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active addresses from one sketch per chain and day, saved to ``daily_sketches``."""
    daily_sketches = sketches.build_daily_address_sketches(
        read_table(spark, data_dir, "block_transactions")
    )
    stored_sketches = replace_table(
        daily_sketches, f"{resolve_output_folder(spark, output_dir)}/daily_sketches"
    )
    return sketches.estimate_active_addresses(stored_sketches)


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that send or receive about 0.5% or more of a chain's transactions, in a single pass."""
    return sketches.estimate_busiest_addresses(
        read_table(spark, data_dir, "block_transactions")
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = (250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate the quantiles of every feature per chain, to help identify extreme values."""
    vectors = build_feature_vectors(
        address_features(read_table(spark, data_dir, "block_transactions"))
    )
    return sketches.estimate_feature_quantiles(vectors, per_milles)


def approx_outlier_labels(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Label the isolation forest scores using a threshold estimated in a single pass."""
    scores = forest_scores(load_chain_vectors(spark, data_dir)).df
    return label_outliers(
        scores,
        materialize(sketches.estimate_thresholds(scores, "chain", contamination)),
        "chain",
        "score",
    )


def approx_local_outlier_factor(
    spark: SparkSession,
    data_dir: str,
    slack: float = APPROXIMATE_SLACK,
    contamination: float = CONTAMINATION,
    stride: int = APPROXIMATE_STRIDE,
) -> DataFrame:
    """Estimate the local outlier factor by sampling one in every ``stride`` neighbours.

    The approximate neighbours may be up to ``1 + slack`` times as far away as the exact nearest neighbours.
    """
    factors = local_outlier_factors(
        standardize(load_chain_vectors(spark, data_dir).df), slack=slack, stride=stride
    )
    return label_by_density(factors, contamination=contamination)


JOBS = [
    approx_unique_degrees,
    approx_active_addresses,
    approx_busiest_addresses,
    approx_feature_quantiles,
    approx_outlier_labels,
    approx_local_outlier_factor,
]
