"""From raw transactions to verdicts in one restartable run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.chains import EXTRACT_START_TIMESTAMP
from chainsieve.operators.detection.detector import detect
from chainsieve.operators.detection.quantiles import CONTAMINATION
from chainsieve.operators.detection.scaling import build_feature_vectors
from chainsieve.operators.extracts import select_transactions
from chainsieve.operators.features import address_features
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.requests import request_warnings
from chainsieve.plans.detection import publish_outliers
from chainsieve.plans.screening import load_evaluated_requests
from chainsieve.schemas import (
    ADDRESS_FEATURES,
    CHAIN,
    DOUBLE,
    STRING,
    TRANSACTION_EXPORT,
    make_schema,
)
from chainsieve.sources.csv_files import scan_csv_typed, sink_csv_append
from chainsieve.sources.origins import DataFolder
from chainsieve.sources.outbox import Outbox
from chainsieve.sources.scratch import measure, resolve_output_folder, materialize
from chainsieve.sources.tables import read_table
from chainsieve.sources.versions import ensure_version


def _explain_verdicts(judged: DataFrame, detection_dir: str) -> DataFrame:
    """The valid requests, each with the score and the threshold behind its verdict."""
    spark = judged.sparkSession
    scores = spark.read.schema(
        make_schema(CHAIN, user_address=STRING, score=DOUBLE)
    ).parquet(f"{detection_dir}/scores")
    thresholds = spark.read.schema(make_schema(CHAIN, threshold=DOUBLE)).parquet(
        f"{detection_dir}/thresholds"
    )
    asked_about = measure(scores.withColumnRenamed("user_address", "with_user"))
    scored = lookup_join(
        judged.where("error IS NULL"), asked_about, ["chain", "with_user"], "left"
    )
    return lookup_join(scored, measure(thresholds), ["chain"], "left").select(
        "request_id",
        "chain",
        "with_user",
        F.col("score").isNotNull().alias("known"),
        "score",
        "threshold",
        "is_risky",
    )


def extract_detect_and_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: int = EXTRACT_START_TIMESTAMP,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Extract transactions, build features, publish each chain's outliers as its list, and screen the requests.

    Each stage reads what the one before wrote and fills one versioned folder: ``extract``, ``features``,
    ``detection`` (lists, scores and thresholds) and ``screening`` (verdicts and invalid requests). A rerun skips a
    stage only if it was finished from the same input with the same parameters. No request enters ``outbox`` twice.
    """
    output_dir, tables = resolve_output_folder(spark, output_dir), DataFolder(data_dir)

    def stage(write: Callable[[str], None], **made_from: object) -> str:
        return ensure_version(spark, f"{output_dir}/{write.__name__}", made_from, write)

    def extract(path: str) -> None:
        sink_csv_append(
            select_transactions(
                read_table(spark, data_dir, "block_transactions"), since
            ),
            path,
            ["chain"],
        )

    def features(path: str) -> None:
        transactions = scan_csv_typed(
            spark, extract_dir, make_schema(CHAIN, TRANSACTION_EXPORT)
        )
        address_features(transactions.where("chain IS NOT NULL")).write.parquet(
            path, mode="append"
        )

    def detection(path: str) -> None:
        table = spark.read.schema(make_schema(CHAIN, ADDRESS_FEATURES)).parquet(
            features_dir
        )
        found = detect(measure(build_feature_vectors(table)), "chain", contamination)
        publish_outliers(found, f"{path}/lists")
        found.scores.df.select("chain", "user_address", "score").write.parquet(
            f"{path}/scores"
        )
        found.detector.thresholds.df.write.parquet(f"{path}/thresholds")

    def screening(path: str) -> None:
        judged = materialize(
            load_evaluated_requests(spark, data_dir, f"{detection_dir}/lists")
        ).df
        _explain_verdicts(judged, detection_dir).write.parquet(f"{path}/verdicts")
        Outbox(spark, f"{output_dir}/outbox").post(
            request_warnings(judged), ["request_id"], "received_at"
        )
        invalid = judged.where("error IS NOT NULL").drop(
            "chain", "direction", "is_risky", "message"
        )
        invalid.write.parquet(f"{path}/invalid_requests")

    extract_dir = stage(
        extract, transactions=tables.identity(spark, "block_transactions"), since=since
    )
    features_dir = stage(features, extract=extract_dir)
    detection_dir = stage(detection, features=features_dir, contamination=contamination)
    screening_dir = stage(
        screening,
        detection=detection_dir,
        requests=tables.identity(spark, "screening_requests"),
    )
    return spark.read.parquet(f"{screening_dir}/verdicts")


JOBS = [extract_detect_and_screen]
