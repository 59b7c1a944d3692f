"""Jobs that detect outlier addresses on each chain and produce diagnostics for reviewing the results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.operators.detection import pca
from chainsieve.operators.detection.clusters import NUM_CLUSTERS, cluster_addresses
from chainsieve.operators.detection.density import (
    NUM_NEIGHBOURS,
    label_by_density,
    local_outlier_factors,
)
from chainsieve.operators.detection.detector import (
    DetectionResult,
    detect,
    forest_scores,
)
from chainsieve.operators.detection.drift import compute_feature_drift
from chainsieve.operators.detection.evaluation import compute_detection_metrics
from chainsieve.operators.detection.forest import ForestSettings, attribute_scores
from chainsieve.operators.detection.quantiles import (
    CONTAMINATION,
    OUTLIER,
    count_labels,
    label_outliers,
    thresholds,
)
from chainsieve.operators.detection.scaling import build_feature_vectors, standardize
from chainsieve.operators.detection.sweep import sweep_contamination
from chainsieve.operators.features import (
    address_features,
    fill_features,
    compute_token_features,
)
from chainsieve.plans.features import feature_files
from chainsieve.plans.saved_detectors import (
    TRAINING_CUTOFF,
    materialize_address_vectors,
)
from chainsieve.plans.screening import (
    load_current_watchlist,
    load_transactions_and_watchlist,
)
from chainsieve.schemas import ADDRESS_FEATURES, CHAIN, FEATURES, make_schema
from chainsieve.sources.csv_files import scan_csv_typed, sink_csv_overwrite
from chainsieve.sources.scratch import Measured, resolve_output_folder, materialize
from chainsieve.sources.tables import read_table
from chainsieve.sources.watchlists import watchlist_files


def load_chain_vectors(spark: SparkSession, data_dir: str) -> Measured:
    """Return the materialized feature vectors of the addresses in ``block_transactions``."""
    return materialize_address_vectors(
        read_table(spark, data_dir, "block_transactions")
    )


def publish_outliers(detection: DetectionResult, lists_dir: str) -> DataFrame:
    """Overwrite each scored chain's watchlist file with its outliers and their features; return the written rows."""
    feature_exprs = [
        f"CAST(vector[{index}] AS {ADDRESS_FEATURES[name].dataType.simpleString()}) AS {name}"
        for index, name in enumerate(FEATURES)
    ]
    files = watchlist_files(detection.scores.df.sparkSession, lists_dir)
    chains = [
        row.chain for row in detection.detector.thresholds.df.select("chain").collect()
    ]
    files.publish(
        detection.outliers.selectExpr("chain", "user_address", *feature_exprs), chains
    )
    return files.read(ADDRESS_FEATURES).where(F.col("chain").isin(chains))


def detect_outliers_in_csv(
    spark: SparkSession,
    features_path: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Detect outlier addresses in ``features_<chain>.csv`` files, or in a feature CSV with a chain column.

    Each chain's outliers and their unscaled features are written to ``watchlist_<chain>.csv`` for screening.
    """
    files = feature_files(spark, features_path)
    if files.paths():
        features = files.read(ADDRESS_FEATURES)
    else:
        features = scan_csv_typed(
            spark, features_path, make_schema(CHAIN, ADDRESS_FEATURES), keep_empty=True
        )
    vectors = materialize(build_feature_vectors(fill_features(features)))
    detection = detect(vectors, "chain", contamination, ForestSettings(seed=seed))
    return publish_outliers(detection, resolve_output_folder(spark, output_dir))


def detect_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Write the feature table as CSV to ``features``, and each chain's outlier addresses to ``outliers``."""
    output_dir = resolve_output_folder(spark, output_dir)
    sink_csv_overwrite(
        address_features(read_table(spark, data_dir, "block_transactions")),
        f"{output_dir}/features",
    )
    return detect_outliers_in_csv(
        spark, f"{output_dir}/features", f"{output_dir}/outliers", contamination, seed
    )


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Assign every address an anomaly score and a label of -1 (outlier) or 1 (inlier)."""
    labelled = detect(
        load_chain_vectors(spark, data_dir), "chain", contamination
    ).labelled
    return labelled.select("chain", "user_address", "score", "label")


def outlier_counts(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Count the inliers and outliers of each chain."""
    return count_labels(
        isolation_forest_scores(spark, data_dir, contamination), "chain"
    )


def outlier_score_attribution(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Attribute each outlier's score to the 17 features by how much their splits contributed to isolating it."""
    detection = detect(load_chain_vectors(spark, data_dir), "chain", contamination)
    return attribute_scores(detection.outliers, detection.detector.forests)


def token_transfer_outliers(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score token senders and receivers, fitting a separate detector per token."""
    group_col = "contract_address"
    vectors = materialize(
        build_feature_vectors(
            compute_token_features(read_table(spark, data_dir, "token_transfers")),
            group_col,
        )
    )
    return detect(vectors, group_col, contamination).labelled.select(
        group_col, "user_address", "addresses", "score", "label"
    )


def contamination_sweep(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str | None = None,
    per_milles: Sequence[int] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Report the outlier count, watchlist overlap and alert volume for each contamination setting."""
    scores = forest_scores(load_chain_vectors(spark, data_dir))
    return sweep_contamination(
        scores, *load_transactions_and_watchlist(spark, data_dir, lists_dir), per_milles
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 17 features per chain to zero mean and unit variance; constant features become 0."""
    z_scores = standardize(load_chain_vectors(spark, data_dir).df)
    return z_scores.selectExpr(
        "chain",
        "user_address",
        *(f"vector[{i}] AS {name}" for i, name in enumerate(FEATURES)),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to find redundant features, which carry extra weight in the models."""
    return pca.correlations(load_chain_vectors(spark, data_dir).df)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of each chain's top two principal components."""
    return pca.component_loadings(
        pca.principal_components(standardize(load_chain_vectors(spark, data_dir).df))
    )


def outlier_projection(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Project every address onto its chain's top two principal components and label it, for plotting."""
    detection = detect(load_chain_vectors(spark, data_dir), "chain", contamination)
    projected = pca.pca_project(
        standardize(detection.scores.df, scaling=detection.detector.scaling)
    )
    return detection.detector.label(projected).select(
        "chain", "user_address", "pc1", "pc2", "label"
    )


def local_outlier_factor(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score and label addresses by local outlier factor (LOF): their neighbours' density relative to their own."""
    factors = local_outlier_factors(
        standardize(load_chain_vectors(spark, data_dir).df), k=k
    )
    return label_by_density(factors, contamination=contamination)


def detector_agreement(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return the addresses flagged as outliers by the isolation forest, LOF or both."""
    detection = detect(load_chain_vectors(spark, data_dir), "chain", contamination)
    factors = local_outlier_factors(
        standardize(detection.scores.df, scaling=detection.detector.scaling)
    )
    join_keys = ["chain", "user_address"]
    is_outlier = F.col("label") == OUTLIER
    forest_flags = detection.labelled.select(
        *join_keys, "score", is_outlier.alias("by_forest")
    )
    lof_flags = label_by_density(factors, contamination=contamination).select(
        *join_keys, "lof", is_outlier.alias("by_lof")
    )
    flagged = forest_flags.join(lof_flags, join_keys).where("by_forest OR by_lof")
    return flagged.select(*join_keys, "score", "lof", "by_forest", "by_lof")


def evaluate_detectors(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Evaluate the isolation forest, LOF and a transaction-count baseline against the watchlist."""
    detection = detect(load_chain_vectors(spark, data_dir))
    degree = sum(
        F.col("vector")[FEATURES.index(name)]
        for name in ("user_in_degree", "user_out_degree")
    )
    degree_thresholds = thresholds(
        detection.scores.select("chain", degree.alias("score")), "chain", "score"
    )
    # Look up each address once for all detectors; later steps need only its flag and scores, not the address.
    marked = load_current_watchlist(spark, data_dir, lists_dir).mark(
        detection.scores.df, {"is_listed": "user_address"}
    )
    z_scores = standardize(
        marked.withColumn("degree", degree), scaling=detection.detector.scaling
    )
    scores = label_by_density(
        local_outlier_factors(z_scores, keep=["is_listed", "score", "degree"])
    )
    labelled_by_detector = {
        "forest": detection.detector.label(scores),
        "lof": scores.withColumn("score", F.col("lof")),
        "degree": label_outliers(
            scores.withColumn("score", F.col("degree")),
            degree_thresholds,
            "chain",
            "score",
        ),
    }
    predictions = [
        df.withColumn("detector", F.lit(name)).drop("threshold")
        for name, df in labelled_by_detector.items()
    ]
    return compute_detection_metrics(reduce(DataFrame.unionByName, predictions))


def address_clusters(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Group each chain's addresses into ``k`` behavioural clusters to reveal very small or distant clusters."""
    return cluster_addresses(
        standardize(load_chain_vectors(spark, data_dir).df), k=k, seed=seed
    )


def feature_drift(
    spark: SparkSession, data_dir: str, split_at: int = TRAINING_CUTOFF
) -> DataFrame:
    """Measure each feature's drift since ``split_at``, to indicate when a saved detector needs retraining."""
    transactions = read_table(spark, data_dir, "block_transactions")
    is_later = F.col("block_timestamp") >= split_at
    earlier, later = (
        build_feature_vectors(address_features(transactions.where(condition)))
        for condition in (~is_later, is_later)
    )
    return compute_feature_drift(earlier, later)


JOBS = [
    detect_outliers_in_csv,
    detect_outliers,
    isolation_forest_scores,
    outlier_counts,
    outlier_score_attribution,
    token_transfer_outliers,
    contamination_sweep,
    standardize_features,
    feature_correlations,
    pca_components,
    outlier_projection,
    local_outlier_factor,
    detector_agreement,
    evaluate_detectors,
    address_clusters,
    feature_drift,
]
