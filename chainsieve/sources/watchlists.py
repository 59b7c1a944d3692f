"""Read and write watchlists, stored as one CSV per chain with addresses in the first column."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.schemas import LONG, STRING, make_schema
from chainsieve.sources.csv_files import (
    PERMISSIVE_OPTIONS,
    ChainFiles,
    scan_chain_files,
)

WATCHLIST_FILE_PREFIX = "watchlist"
EDITION_SCHEMA = make_schema(user_address=STRING, published_at=LONG)


def watchlist_files(spark: SparkSession, lists_dir: str) -> ChainFiles:
    """Return the ``watchlist_<chain>.csv`` files in a directory."""
    return ChainFiles(spark, lists_dir, WATCHLIST_FILE_PREFIX)


def replace_watchlists(watchlist: DataFrame, lists_dir: str) -> None:
    """Overwrite all watchlists in a directory. Chains that no longer have entries get an empty watchlist."""
    files = watchlist_files(watchlist.sparkSession, lists_dir)
    files.publish(watchlist.select("chain", "user_address"), chains=files.paths())


def scan_watchlist(spark: SparkSession, paths_by_chain: dict[str, str]) -> DataFrame:
    """Return ``chain`` and ``user_address``, reading addresses from each file's first column and skipping the header.

    Each file is opened once and read in full, so a concurrent overwrite never yields a mix of old and new entries.
    """
    return scan_chain_files(
        spark, paths_by_chain, make_schema(user_address=STRING), **PERMISSIVE_OPTIONS
    )


def load_watchlists(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Load the current entries of all watchlists in a directory."""
    files = watchlist_files(spark, lists_dir)
    if not files.folder.exists():
        raise FileNotFoundError(f"no watchlist folder at {lists_dir}")
    return scan_watchlist(spark, files.paths())


def publish_editions(editions: DataFrame, lists_dir: str) -> None:
    """Overwrite each given chain's watchlist with one edition, writing ``published_at`` as the second column."""
    watchlist_files(editions.sparkSession, lists_dir).publish(
        editions.select("chain", *EDITION_SCHEMA.names)
    )


def load_editions(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Load the watchlist entries written by `publish_editions`, if any."""
    return watchlist_files(spark, lists_dir).read(EDITION_SCHEMA)
