"""Train and save a detector, then score new addresses without retraining.

A saved detector is a versioned directory of three Parquet tables: ``scaling``, ``nodes`` and ``thresholds``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.operators.detection.detector import Detector, detect
from chainsieve.operators.detection.forest import (
    ForestSettings,
    forests_to_nodes,
    forests_from_nodes,
)
from chainsieve.operators.detection.quantiles import CONTAMINATION
from chainsieve.operators.detection.scaling import SCALING_SCHEMA, build_feature_vectors
from chainsieve.operators.features import address_features
from chainsieve.schemas import CHAIN, DOUBLE, INT, STRING, make_schema
from chainsieve.sources.scratch import (
    Measured,
    measure,
    resolve_output_folder,
    materialize,
)
from chainsieve.sources.tables import read_table
from chainsieve.sources.versions import resolve_current_version, new_version

NODES_SCHEMA = make_schema(
    CHAIN, tree=INT, node=INT, depth=INT, feature=STRING, cut=DOUBLE, sample_rows=INT
)

# Default end of the training period: 2023-10-23 00:00 UTC.
TRAINING_CUTOFF = 1698019200


def materialize_address_vectors(transactions: DataFrame) -> Measured:
    """Materialize the feature vectors of all non-null addresses, since models read them several times."""
    return materialize(build_feature_vectors(address_features(transactions)))


def save_detector(detector: Detector, model_dir: str) -> None:
    """Save a per-chain detector, replacing the previous version."""
    forests = detector.forests.df
    with new_version(forests.sparkSession, model_dir) as staging_dir:
        forests.select("chain", *SCALING_SCHEMA.names).write.parquet(
            f"{staging_dir}/scaling"
        )
        forests_to_nodes(forests).write.parquet(f"{staging_dir}/nodes")
        detector.thresholds.df.write.parquet(f"{staging_dir}/thresholds")


def load_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the node table of a saved detector."""
    return spark.read.schema(NODES_SCHEMA).parquet(
        f"{resolve_current_version(spark, model_dir)}/nodes"
    )


def load_detector(spark: SparkSession, model_dir: str) -> Detector:
    """Load the latest detector written by `save_detector`."""
    version_dir = resolve_current_version(spark, model_dir)
    scaling = spark.read.schema(make_schema(CHAIN, SCALING_SCHEMA)).parquet(
        f"{version_dir}/scaling"
    )
    thresholds = spark.read.schema(make_schema(CHAIN, threshold=DOUBLE)).parquet(
        f"{version_dir}/thresholds"
    )
    return Detector(
        "chain",
        materialize(forests_from_nodes(load_nodes(spark, version_dir), scaling)),
        measure(thresholds),
    )


def train_detector(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    until: int | None = None,
    contamination: float = CONTAMINATION,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Fit and save a detector on the transactions before ``until`` (default: all); return the training addresses."""
    transactions = read_table(spark, data_dir, "block_transactions")
    vectors = materialize_address_vectors(
        transactions
        if until is None
        else transactions.where(F.col("block_timestamp") < until)
    )
    save_detector(
        detect(vectors, "chain", contamination, ForestSettings(seed=seed)).detector,
        model_dir,
    )
    return vectors.df.select("chain", "user_address")


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit an isolation forest per chain, save it for later scoring, and return the saved nodes."""
    model_dir = resolve_output_folder(spark, model_dir)
    train_detector(spark, data_dir, model_dir)
    return load_nodes(spark, model_dir)


def score_addresses(
    spark: SparkSession, data_dir: str, model_dir: str, since: int = TRAINING_CUTOFF
) -> DataFrame:
    """Score addresses with a saved detector, using the transactions at or after ``since``."""
    transactions = read_table(spark, data_dir, "block_transactions").where(
        F.col("block_timestamp") >= since
    )
    predictions = load_detector(spark, model_dir).judge(
        materialize_address_vectors(transactions)
    )
    return predictions.select("chain", "user_address", "score", "threshold", "label")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split_at: int = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a detector on the period before ``split_at``, then score the later period's addresses."""
    model_dir = resolve_output_folder(spark, model_dir)
    training_addresses = train_detector(
        spark, data_dir, model_dir, split_at
    ).withColumn("seen", F.lit(True))
    predictions = score_addresses(spark, data_dir, model_dir, split_at).join(
        training_addresses, ["chain", "user_address"], "left"
    )
    return predictions.selectExpr(
        "chain",
        "user_address",
        "seen IS NOT NULL AS seen_in_training",
        "score",
        "threshold",
        "label",
    )


JOBS = [train_detector, isolation_forest_fit, score_addresses, score_with_saved_model]
