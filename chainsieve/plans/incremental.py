"""Incrementally maintained tables.

Every ``merge`` takes one batch and its name. Merges are idempotent: a batch whose name is already committed is
skipped, and an interrupted run can safely be retried.
"""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.chains import EXTRACT_START_TIMESTAMP
from chainsieve.functions.json_values import member_count
from chainsieve.functions.times import DAY, floor_to, utc_date
from chainsieve.operators import features, wallets
from chainsieve.operators.extracts import select_transactions
from chainsieve.operators.ingest import NEEDED_FIELDS
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.watchlists import update_listing_periods
from chainsieve.operators.transactions import PARTY_COLUMNS, get_distinct_addresses
from chainsieve.schemas import (
    ADDRESS_FEATURES,
    BOOLEAN,
    CHAIN,
    DATE,
    INT,
    LONG,
    STRING,
    TRANSACTION_EXPORT,
    WALLET_DOCUMENTS,
    WALLETS,
    make_schema,
)
from chainsieve.sources.files import Folder
from chainsieve.sources.journal import (
    Journal,
    Run,
    Table,
    build_bucket_filter,
    build_key_filter,
)
from chainsieve.sources.scratch import Measured, measure, materialize
from chainsieve.sources.tables import empty_table, read_partitioned, read_table


class TransactionExtract:
    """A plain Parquet table of deduplicated transactions, partitioned by batch (``delivery``), chain and date.

    Each batch's partition is published with an atomic rename, so it also serves as the batch's commit marker.
    """

    SCHEMA = make_schema(CHAIN, TRANSACTION_EXPORT, block_date=DATE)

    def __init__(
        self, spark: SparkSession, path: str, since: int = EXTRACT_START_TIMESTAMP
    ):
        self.spark = spark
        self.since = since
        self._table = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return the stored transactions."""
        if not self._table.exists():
            return empty_table(self.spark, self.SCHEMA)
        return read_partitioned(self.spark, self._table.path, self.SCHEMA, ["chain"])

    def merge(self, transactions: DataFrame, name: str) -> None:
        """Append new transactions, deduplicating only against the partitions in the batch's date range."""
        partition = f"delivery={quote(name, safe='')}"
        if partition in self._table:
            return
        recent_df = select_transactions(transactions, self.since)
        batch_df = recent_df.withColumn(
            "block_date", utc_date(F.col("block_timestamp"))
        )
        min_date, max_date = batch_df.agg(
            F.min("block_date"), F.max("block_date")
        ).first()
        existing_df = self.read().where(
            F.col("block_date").between(min_date, max_date)
            | F.col("block_date").isNull()
        )
        new_df = (
            batch_df.distinct()
            .join(existing_df, ["chain", "_id"], "left_anti")
            .hint("rebalance", "chain", "block_date")
        )
        with self._table.publish(partition) as staging_dir:
            new_df.write.parquet(
                staging_dir, mode="append", partitionBy=["chain", "block_date"]
            )


class FeatureTable:
    """Per-address features, updated incrementally for the addresses in each batch.

    A late-arriving row can split any gap between transactions or repeat a counterparty, so exact features need more
    state than running totals: statistics per address, direction and active day, plus the distinct sender-receiver
    pairs. A batch rewrites only the days it has rows for and appends only new pairs; transactions are not stored.
    All state is bucketed by address, and only the buckets containing the batch's addresses are read.

    A batch is small if its addresses can be broadcast. In that case they filter the state before the shuffle, and the
    changes are coalesced into a few files. The changes of a large batch are written by the tasks that compute them.

    ``extend`` can add the columns declared in ``extra`` to the changed rows before they are written.
    """

    INPUT = ["chain", *NEEDED_FIELDS]

    # Column order must match the feature operators' grouping keys so that all steps reuse a single shuffle.
    ADDRESS = ["user_address", "chain"]
    DAY_KEY = ["chain", "user_address", "direction", "period"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extend: Callable[[DataFrame], DataFrame] = lambda df: df,
        extra: StructType | None = None,
    ):
        tables = {
            "days": Table(
                make_schema(CHAIN, features.DAILY_STATS_SCHEMA),
                self.DAY_KEY,
                "user_address",
            ),
            "pairs": Table(
                make_schema(CHAIN, from_address=STRING, to_address=STRING),
                bucket_by="from_address",
            ),
            "addresses": Table(
                make_schema(CHAIN, ADDRESS_FEATURES, extra or make_schema()),
                self.ADDRESS,
                "user_address",
            ),
        }
        self._journal = Journal(spark, path, tables)
        self._extend = extend

    def read(self) -> DataFrame:
        """Return one row per address, including the null address."""
        return self._journal.read("addresses")

    def merge(self, transactions: DataFrame, name: str) -> None:
        """Upsert the features of the batch's addresses. Transactions are not deduplicated."""
        if name in self._journal:
            return
        with self._journal.run(name) as run:
            batch_df = materialize(transactions.select(self.INPUT)).df
            batch_addresses = materialize(get_distinct_addresses(batch_df, "chain"))
            bucket_filter = build_bucket_filter(batch_addresses, "user_address")
            filter_by_address = build_key_filter(
                batch_addresses.select(*self.ADDRESS), bucket_filter
            )

            self._update_days(run, batch_df, batch_addresses, bucket_filter)
            new_pairs = self._add_pairs(run, batch_df, batch_addresses, bucket_filter)

            def filter_and_repartition(df: DataFrame) -> DataFrame:
                return filter_by_address(df).repartition(*self.ADDRESS)

            totals = features.compute_direction_totals(
                run.read("days", filter_and_repartition)
            )
            features_df = features.assemble_features(
                totals, features.compute_unique_degrees(new_pairs)
            )
            updated_df = self._raise_degrees(
                features_df, run.read("addresses", filter_and_repartition)
            )

            # Null join keys never match, so add the null address separately with all features set to 0.
            null_address_df = batch_addresses.df.where("user_address IS NULL")
            upserts = updated_df.unionByName(
                null_address_df, allowMissingColumns=True
            ).fillna(0)
            run.write(
                "addresses", self._extend(upserts), gather=batch_addresses.is_small
            )

    @staticmethod
    def _update_days(
        run: Run, transactions: DataFrame, addresses: Measured, bucket_filter: Column
    ) -> None:
        """Merge transactions into the daily statistics, skipping stored days before the batch's earliest day."""
        first_day = transactions.agg(floor_to(F.min("block_timestamp"), DAY)).first()[0]
        period_filter = (F.col("period") >= first_day) | (
            F.col("period") == features.NULL_TIMESTAMP_PERIOD
        )
        prune = (
            build_key_filter(addresses, bucket_filter)
            if addresses.is_small
            else lambda df: df.where(bucket_filter)
        )
        daily_stats = features.compute_daily_stats(
            transactions, run.read("days", prune).where(period_filter)
        )
        run.write("days", daily_stats, gather=addresses.is_small)

    @staticmethod
    def _add_pairs(
        run: Run, transactions: DataFrame, addresses: Measured, bucket_filter: Column
    ) -> DataFrame:
        """Append and return the new pairs. A small batch shuffles only the stored pairs between its addresses."""
        existing_pairs = run.read("pairs", lambda df: df.where(bucket_filter))
        if addresses.is_small:
            for party in PARTY_COLUMNS:
                existing_pairs = existing_pairs.join(
                    addresses.joinable.toDF("chain", party),
                    ["chain", party],
                    "left_semi",
                )
        new_pairs = features.get_distinct_pairs(transactions).join(
            existing_pairs, ["chain", *PARTY_COLUMNS], "left_anti"
        )
        run.write("pairs", new_pairs, gather=addresses.is_small)
        return run.changes("pairs")

    @classmethod
    def _raise_degrees(
        cls, features_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Add the stored distinct counterparty counts to those computed from the new pairs alone."""
        previous_df = existing_df.select(
            *cls.ADDRESS, F.struct(*features.UNIQUE_DEGREES).alias("before")
        )
        total_degrees = {
            name: F.col(name) + F.coalesce(f"before.{name}", F.lit(0))
            for name in features.UNIQUE_DEGREES
        }
        return (
            features_df.join(previous_df.hint("merge"), cls.ADDRESS, "left")
            .withColumns(total_degrees)
            .select(features_df.columns)
        )


class WalletTable:
    """The latest version of each wallet, built from an initial full load and dumps of new and changed documents."""

    def __init__(self, spark: SparkSession, path: str):
        tables = {
            "wallets": Table(
                make_schema(WALLETS, dumped_at=LONG, dump_id=LONG, was_loaded=BOOLEAN),
                ["_id"],
                "_id",
            ),
            "quarantine": Table(WALLET_DOCUMENTS, keys=["dump_id"]),
        }
        self._journal = Journal(spark, path, tables)

    def read(self) -> DataFrame:
        """Return all wallet columns, plus the source dump and whether the wallet was in the full load."""
        return self._journal.read("wallets")

    def quarantine(self) -> DataFrame:
        """Return the quarantined dumps: those that are not a JSON object with a string ``_id``."""
        return self._journal.read("quarantine")

    def outcomes(self) -> DataFrame:
        """Return a summary row per wallet with its merge outcome: ``updated``, ``inserted`` or ``kept``."""
        outcome = F.expr(
            "CASE WHEN dump_id IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END"
        )
        balance_changes = member_count(F.col("balance_change_logs")).alias(
            "balance_changes"
        )
        return self.read().select(
            "_id",
            "chain_id",
            "address",
            "balance_in_usd",
            balance_changes,
            outcome.alias("outcome"),
            "dump_id",
        )

    def load(self, snapshot_df: DataFrame) -> None:
        """Run the initial full load from a wallet snapshot, unless the table is already initialised."""
        if self._journal.is_empty():
            null_long = F.lit(None).cast(LONG)
            lineage_columns = {
                "dumped_at": null_long,
                "dump_id": null_long,
                "was_loaded": F.lit(True),
            }
            with self._journal.run("full-load") as run:
                run.write("wallets", snapshot_df.withColumns(lineage_columns))

    def merge(self, dumps: DataFrame, name: str) -> None:
        """Upsert each wallet's latest document, unless the stored version is at least as recent."""
        if name in self._journal:
            return
        with self._journal.run(name) as run:
            latest_df = materialize(
                wallets.get_latest_versions(wallets.parse_documents_with_id(dumps))
            ).df
            wallet_ids = measure(latest_df.select("_id"))
            existing_df = run.read(
                "wallets",
                build_key_filter(wallet_ids, build_bucket_filter(wallet_ids, "_id")),
            )
            versions = existing_df.selectExpr(
                "_id", "was_loaded", "struct(dumped_at, dump_id) AS version"
            )
            upserts = latest_df.join(versions, "_id", "left").where(
                "version IS NULL OR (dumped_at, dump_id) > version"
            )
            run.write("wallets", upserts.fillna({"was_loaded": False}))
            run.write("quarantine", wallets.select_dumps_without_id(dumps))


class WatchlistHistory:
    """The listing periods of each address (SCD Type 2), built from successive editions (full watchlist snapshots)."""

    def __init__(self, spark: SparkSession, path: str):
        periods_schema = make_schema(
            CHAIN,
            user_address=STRING,
            listed_from=LONG,
            listed_until=LONG,
            editions=INT,
        )
        tables = {
            "periods": Table(
                periods_schema, keys=["chain", "user_address", "listed_from"]
            ),
            "editions": Table(make_schema(CHAIN, published_at=LONG)),
        }
        self._journal = Journal(spark, path, tables)

    def read(self) -> DataFrame:
        """Return one row per continuous listing period; ``listed_until`` is null while the address is still listed."""
        return self._journal.read("periods")

    def merge(self, editions: DataFrame, name: str) -> None:
        """Merge complete editions, skipping those already merged. A new edition must postdate its chain's latest."""
        if name in self._journal:
            return
        keys = ["chain", "published_at"]
        existing_df = self._journal.read("editions")
        latest_df = existing_df.groupBy("chain").agg(
            F.max("published_at").alias("latest")
        )
        new_editions = materialize(
            editions.select(keys)
            .distinct()
            .join(existing_df, keys, "left_anti")
            .join(latest_df, "chain", "left")
        )
        if late_edition := new_editions.df.where("published_at < latest").first():
            raise ValueError(
                f"edition {late_edition.published_at} of {late_edition.chain} is older than the merged {late_edition.latest}"
            )
        open_periods = self.read().where("listed_until IS NULL")
        with self._journal.run(name) as run:
            run.write(
                "periods",
                update_listing_periods(
                    open_periods, lookup_join(editions, new_editions, keys, "left_semi")
                ),
            )
            run.write("editions", new_editions.df)


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    since: int = EXTRACT_START_TIMESTAMP,
) -> DataFrame:
    """Merge the batch in ``data_dir`` into the stored transaction extract, and return the extract."""
    table = TransactionExtract(spark, output_dir, since)
    table.merge(read_table(spark, data_dir, "block_transactions"), name)
    return table.read()


def merge_features(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> DataFrame:
    """Update the stored feature table from the transaction batch in ``data_dir``, and return the table."""
    table = FeatureTable(spark, output_dir)
    table.merge(read_table(spark, data_dir, "block_transactions"), name)
    return table.read()


def merge_wallet_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    full_load: bool = False,
) -> DataFrame:
    """Merge the wallet dumps in ``data_dir`` into the wallet table, optionally after an initial full load."""
    table = WalletTable(spark, output_dir)
    if full_load:
        table.load(read_table(spark, data_dir, "wallets"))
    table.merge(read_table(spark, data_dir, "wallet_documents"), name)
    return table.outcomes()


def merge_watchlist_editions(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> DataFrame:
    """Merge the watchlist editions in ``data_dir`` into the stored listing history, and return the history."""
    history = WatchlistHistory(spark, output_dir)
    history.merge(read_table(spark, data_dir, "watchlist_editions"), name)
    return history.read()


JOBS = [
    merge_transactions,
    merge_features,
    merge_wallet_dumps,
    merge_watchlist_editions,
]
