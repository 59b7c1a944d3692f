"""Jobs that publish, refresh and analyze the watchlists."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators.detection.detector import detect
from chainsieve.operators.detection.quantiles import CONTAMINATION
from chainsieve.operators.detection.scaling import standardize
from chainsieve.operators.screening import watchlists
from chainsieve.operators.screening.membership import get_distinct_entries
from chainsieve.plans.detection import load_chain_vectors
from chainsieve.plans.screening import (
    load_current_watchlist,
    load_transactions_and_watchlist,
)
from chainsieve.schemas import BOOLEAN, STRING, make_schema
from chainsieve.sources.files import Folder
from chainsieve.sources.origins import DataFolder
from chainsieve.sources.scratch import resolve_output_folder
from chainsieve.sources.tables import read_table
from chainsieve.sources.versions import FINISHED_MARKER
from chainsieve.sources.watchlists import load_watchlists, replace_watchlists

WATCHLIST_CHANGES_SCHEMA = make_schema(
    chain=STRING, user_address=STRING, was_listed=BOOLEAN, outcome=STRING
)
INPUTS = "_INPUTS"


def publish_watchlists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each chain's watchlist as ``watchlist_<chain>.csv`` and return the entries read back from those files."""
    lists_dir = resolve_output_folder(spark, output_dir)
    replace_watchlists(read_table(spark, data_dir, "watchlist"), lists_dir)
    return get_distinct_entries(load_watchlists(spark, lists_dir))


def refresh_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: int | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Overwrite the files in ``lists`` with new detection results, and log the added, kept and removed entries.

    Runs are numbered. The first is compared with the ``watchlist`` table and each later one with the previous run.
    The change log, ``changes/run=<run>``, is committed first and the files are derived from it, so retrying an
    interrupted run is idempotent. By default a call starts the next run, or retries the last one if it was
    interrupted and had the same inputs.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    change_log = Folder(spark, f"{output_dir}/changes")
    inputs = {
        "transactions": DataFolder(data_dir).identity(spark, "block_transactions"),
        "contamination": contamination,
    }

    def read_changes(run_number: int) -> DataFrame:
        return spark.read.schema(WATCHLIST_CHANGES_SCHEMA).parquet(
            change_log / f"run={run_number}"
        )

    def read_watchlist_as_of(run_number: int) -> DataFrame:
        return read_changes(run_number).where("outcome != 'removed'")

    def has_same_inputs(run_number: int) -> bool:
        return change_log.read_note(f"run={run_number}/{INPUTS}") == inputs

    logged_runs = change_log.numbers("run")
    last_run = max(logged_runs, default=0)
    if run is None:
        run = (
            last_run
            if has_same_inputs(last_run)
            and f"run={last_run}/{FINISHED_MARKER}" not in change_log
            else last_run + 1
        )
    if run > last_run:
        previous_df = (
            read_watchlist_as_of(last_run)
            if logged_runs
            else read_table(spark, data_dir, "watchlist")
        )
        detection = detect(load_chain_vectors(spark, data_dir), "chain", contamination)
        with change_log.publish(f"run={run}") as staging_dir:
            changes_df = watchlists.diff_watchlists(
                previous_df, detection.outliers, detection.detector.thresholds.df
            )
            changes_df.write.parquet(staging_dir, mode="append")
            Folder(spark, staging_dir).write_note(INPUTS, inputs)
    elif not has_same_inputs(run):
        raise ValueError(
            f"run {run} does not come after run {last_run}, nor does it repeat one with the same input"
        )
    replace_watchlists(read_watchlist_as_of(max(run, last_run)), f"{output_dir}/lists")
    change_log.write_note(f"run={max(run, last_run)}/{FINISHED_MARKER}", {})
    return read_changes(run)


def watchlist_exposure(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Compute each unlisted address's direct exposure to listed addresses."""
    return watchlists.compute_direct_exposure(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir)
    )


def cross_chain_watchlist_gaps(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Find addresses that are listed on one chain but transact on another where they are not listed."""
    return watchlists.find_cross_chain_gaps(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir)
    )


def watchlist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every listed address with wallet balances and contract metadata."""
    table_names = ("watchlist", "wallets", "multichain_wallets", "smart_contracts")
    return watchlists.build_listed_profiles(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def watchlist_explanations(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Return the features in which each listed address deviates most from the rest of its chain."""
    z_scores = standardize(load_chain_vectors(spark, data_dir).df)
    listed_z_scores = load_current_watchlist(spark, data_dir, lists_dir).keep(
        z_scores, "user_address"
    )
    return watchlists.rank_extreme_features(listed_z_scores, top)


def watchlist_lookalikes(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest unlisted neighbours of each listed address in standardized feature space."""
    z_scores = standardize(load_chain_vectors(spark, data_dir).df)
    return watchlists.find_nearest_unlisted(
        z_scores, load_current_watchlist(spark, data_dir, lists_dir), k
    )


JOBS = [
    publish_watchlists,
    refresh_watchlist,
    watchlist_exposure,
    cross_chain_watchlist_gaps,
    watchlist_profiles,
    watchlist_explanations,
    watchlist_lookalikes,
]
