"""Streaming jobs that track address behaviour as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators.bursts import (
    BURSTS_SCHEMA,
    SENDER_KEYS,
    SENDS_SCHEMA,
    affected_spans,
    recompute_bursts,
    get_distinct_sends,
)
from chainsieve.operators.detection.scaling import feature_vector
from chainsieve.plans.incremental import FeatureTable
from chainsieve.plans.saved_detectors import load_detector
from chainsieve.schemas import BOOLEAN, DOUBLE, INT, make_schema
from chainsieve.sources.daily import DailyTable
from chainsieve.sources.journal import (
    Journal,
    Table,
    build_bucket_filter,
    build_key_filter,
)
from chainsieve.sources.scratch import materialize
from chainsieve.streaming.runner import Pace, RunningJob, batch_name


def _start_feature_updates(
    spark: SparkSession,
    table: FeatureTable,
    transactions_dir: str,
    output_dir: str,
    pace: Pace,
) -> RunningJob:
    transactions = pace.read(spark, transactions_dir, "block_transactions").select(
        FeatureTable.INPUT
    )
    query = pace.start(
        transactions,
        lambda batch, batch_id: table.merge(batch, batch_name(batch_id)),
        output_dir,
    )
    return RunningJob(query, lambda: table.read().where("user_address IS NOT NULL"))


def stream_address_features(
    spark: SparkSession, transactions_dir: str, output_dir: str, pace: Pace = Pace()
) -> RunningJob:
    """Incrementally update the 17 features of each address. Transactions may arrive out of order."""
    return _start_feature_updates(
        spark,
        FeatureTable(spark, f"{output_dir}/tables"),
        transactions_dir,
        output_dir,
        pace,
    )


def stream_outlier_scores(
    spark: SparkSession,
    transactions_dir: str,
    model_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> RunningJob:
    """Rescore an address with a saved detector whenever a transaction changes its features."""
    detector = load_detector(spark, model_dir)

    def score_addresses(updated_features: DataFrame) -> DataFrame:
        address_features = updated_features.where("user_address IS NOT NULL")
        return detector.judge(address_features.withColumn("vector", feature_vector()))

    table = FeatureTable(
        spark,
        f"{output_dir}/tables",
        score_addresses,
        make_schema(score=DOUBLE, label=INT),
    )
    job = _start_feature_updates(spark, table, transactions_dir, output_dir, pace)
    output_columns = [
        "chain",
        "user_address",
        "user_in_degree AS in_degree",
        "user_out_degree AS out_degree",
        "score",
        "label",
    ]
    return RunningJob(job.query, lambda: job.read().selectExpr(output_columns))


def stream_sender_bursts(
    spark: SparkSession, transactions_dir: str, output_dir: str, pace: Pace = Pace()
) -> RunningJob:
    """Maintain a table of transaction bursts per sender. A late transaction may extend a burst or merge two."""
    sends = DailyTable(
        spark, f"{output_dir}/sends", SENDS_SCHEMA, "block_timestamp", ["chain", "_id"]
    )
    table = Table(
        make_schema(BURSTS_SCHEMA, is_superseded=BOOLEAN),
        [*SENDER_KEYS, "started_at"],
        bucket_by="from_address",
    )
    journal = Journal(spark, f"{output_dir}/tables", {"bursts": table})

    def drop_superseded(bursts: DataFrame) -> DataFrame:
        return bursts.where("NOT is_superseded").drop("is_superseded")

    def update_bursts(batch: DataFrame, batch_id: int) -> None:
        if batch_name(batch_id) in journal:
            return
        batch_sends = materialize(get_distinct_sends(batch)).df
        sends.add(batch_sends)
        spans = affected_spans(batch_sends)
        with journal.run(batch_name(batch_id)) as run:
            sender_bursts = run.read(
                "bursts",
                build_key_filter(
                    spans.select(*SENDER_KEYS),
                    build_bucket_filter(spans, "from_address"),
                ),
            )
            run.write(
                "bursts", recompute_bursts(spans, sends, drop_superseded(sender_bursts))
            )

    query = pace.start(
        pace.read(spark, transactions_dir, "block_transactions").select(
            SENDS_SCHEMA.names
        ),
        update_bursts,
        output_dir,
    )
    return RunningJob(query, lambda: drop_superseded(journal.read("bursts")))


JOBS = [stream_address_features, stream_outlier_scores, stream_sender_bursts]
