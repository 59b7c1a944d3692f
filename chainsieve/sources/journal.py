"""Merge-on-read Parquet tables that incremental and streaming jobs upsert into, one run at a time.

Each run writes only its own changes, to a new folder ``<number>-<run name>/<table>``. The folder is committed
with a single rename, so it is both the data and the commit marker: an interrupted run leaves no partial
changes, and a replayed run can be detected. Assumes a single writer per journal.

To keep reads fast, the latest folders are periodically compacted into one, ``<number>@<first compacted run>``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.schemas import INT, make_schema
from chainsieve.sources.files import Folder
from chainsieve.sources.scratch import Measured, short_lived_tables
from chainsieve.sources.tables import empty_table

RUN_NUMBER = "run_number"
NUMBER_DIGITS = 9

# Stored tables depend on the number of buckets, so it must never change.
BUCKET = "bucket"
NUM_BUCKETS = 32

# A folder is compacted with newer ones only once they total half its size, so that each row is rewritten a
# logarithmic number of times.
COMPACTION_RATIO = 2

# Compression codec for bucketed tables. Spark's default is ineffective on hex strings such as addresses.
COMPRESSION = "zstd"

# Filters rows by key. Applied before deduplicating row versions, so that only matching rows are shuffled.
RowFilter = Callable[[DataFrame], DataFrame]

# Folders written by this application and not yet cleaned up. Cleanup never touches any other folder.
_owned_folders: set[str] = set()


def _hash_bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_BUCKETS)).cast(INT)


def build_bucket_filter(keys: Measured, bucket_by: str) -> Column:
    """Build a partition filter for the buckets that the ``bucket_by`` values in ``keys`` hash to."""
    return F.col(BUCKET).isin(
        keys.df.agg(F.collect_set(_hash_bucket(bucket_by))).first()[0]
    )


def build_key_filter(keys: Measured, bucket_filter: Column) -> RowFilter:
    """Build a row filter that prunes buckets, then semi-joins with ``keys`` on all of its columns."""
    return lambda df: df.where(bucket_filter).join(
        keys.joinable, keys.df.columns, "left_semi"
    )


@dataclass(frozen=True)
class Table:
    """A journal table definition. Rows are upserted by ``keys`` if given, and appended otherwise.

    If ``bucket_by`` is set, the table is hash-partitioned and sorted by that column.
    """

    schema: StructType
    keys: Sequence[str] = ()
    bucket_by: str | None = None

    def read(
        self, spark: SparkSession, paths: Sequence[str], row_filter: RowFilter | None
    ) -> DataFrame:
        """Merge the changes in the given folders into a snapshot of the table."""
        if not paths:
            return empty_table(spark, self.schema)
        reader = spark.read.schema(
            make_schema(self.schema, **{RUN_NUMBER: INT, BUCKET: INT})
        )
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)
        if row_filter:
            df = row_filter(df)
        if self.keys and len(paths) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(F.desc(RUN_NUMBER))
            df = df.withColumn("age", F.row_number().over(latest_first)).where(
                "age = 1"
            )
        return df.select(self.schema.names)

    def write(
        self, changes_df: DataFrame, path: str, run_number: int, gather: bool = True
    ) -> None:
        """Write one run's changes. If ``gather`` is set, bucketed tables are first shuffled by bucket."""
        df = changes_df.select(*self.schema.names, F.lit(run_number).alias(RUN_NUMBER))
        if self.bucket_by is None:
            df.write.parquet(path)
        else:
            bucketed_df = df.withColumn(BUCKET, _hash_bucket(self.bucket_by))
            if gather:
                bucketed_df = bucketed_df.hint("rebalance", BUCKET)
            sorted_df = bucketed_df.sortWithinPartitions(BUCKET, self.bucket_by)
            sorted_df.write.parquet(path, partitionBy=BUCKET, compression=COMPRESSION)


@dataclass
class Run:
    """An uncommitted run. DataFrames it reads, writes or materializes are valid until its ``with`` block exits."""

    spark: SparkSession
    tables: Mapping[str, Table]
    number: int
    earlier_folders: Sequence[str]
    draft: str
    written: set[str] = field(default_factory=set)

    def read(self, table: str, row_filter: RowFilter | None = None) -> DataFrame:
        """Read a table, including this run's uncommitted changes."""
        folders = (
            [*self.earlier_folders, self.draft]
            if table in self.written
            else self.earlier_folders
        )
        return self.tables[table].read(
            self.spark, [f"{folder}/{table}" for folder in folders], row_filter
        )

    def changes(self, table: str) -> DataFrame:
        """Return the rows that this run has written to a table."""
        return replace(self, earlier_folders=[]).read(table)

    def write(self, table: str, changes_df: DataFrame, gather: bool = True) -> None:
        """Stage all of this run's changes to a table.

        With ``gather=False`` there is no shuffle and each task writes one file per bucket, which suits large writes.
        """
        self.tables[table].write(
            changes_df, f"{self.draft}/{table}", self.number, gather
        )
        self.written.add(table)


def _parse_run_number(name: str) -> int:
    return int(name[:NUMBER_DIGITS])


def _parse_first_run_number(name: str) -> int:
    """Return the number of the earliest run whose changes a folder contains."""
    return (
        int(name[NUMBER_DIGITS + 1 :])
        if name[NUMBER_DIGITS] == "@"
        else _parse_run_number(name)
    )


class Journal:
    """The tables of one job, compacted so that reads span at most about ``compact_after`` folders.

    Table data in superseded folders is not deleted until the next compaction, which gives active readers time to
    finish. Only data written by this application is deleted; the rest is left for the owner: see `superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        compact_after: int = 16,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.tables = tables
        self.compact_after = compact_after

    def __contains__(self, name: str) -> bool:
        return bool(
            self.folder.names(f"{'[0-9]' * NUMBER_DIGITS}-{quote(name, safe='')}")
        )

    def _live(self) -> list[str]:
        """Return the names of the folders not superseded by a compaction, oldest first."""
        live_names = []
        for name in reversed(self.folder.names("[0-9]*")):
            if not live_names or _parse_run_number(name) < _parse_first_run_number(
                live_names[-1]
            ):
                live_names.append(name)
        return live_names[::-1]

    def superseded(self) -> list[str]:
        """List the folders whose data is no longer read. The folders themselves must remain as commit markers."""
        return [
            self.folder / name
            for name in sorted(
                set(self.folder.names("[0-9]*")).difference(self._live())
            )
        ]

    def is_empty(self) -> bool:
        """Return True if no run has been committed yet."""
        return not self._live()

    def read(self, table: str) -> DataFrame:
        """Read a table as of the last committed run."""
        return self.tables[table].read(
            self.spark, [self.folder / f"{name}/{table}" for name in self._live()], None
        )

    @contextmanager
    def _next_run(self, suffix: str) -> Iterator[Run]:
        live_names = self._live()
        run_number = _parse_run_number(live_names[-1]) + 1 if live_names else 1
        name = f"{run_number:0{NUMBER_DIGITS}d}{suffix}"
        with self.folder.publish(name) as staging_dir, short_lived_tables(self.spark):
            run = Run(
                self.spark,
                self.tables,
                run_number,
                [self.folder / live_name for live_name in live_names],
                staging_dir,
            )
            yield run
            for table in self.tables.keys() - run.written:
                Folder(self.spark, f"{staging_dir}/{table}").create()
        _owned_folders.add(self.folder / name)

    def run(self, name: str) -> AbstractContextManager[Run]:
        """Start a run that is committed under ``name`` if its ``with`` block succeeds."""
        if len(self._live()) > self.compact_after:
            self._fold()
        return self._next_run(f"-{quote(name, safe='')}")

    def _fold(self) -> None:
        for path in _owned_folders.intersection(self.superseded()):
            Folder(self.spark, path).remove_own(self.tables)
            _owned_folders.remove(path)
        live_names = self._live()
        sizes, start = [
            Folder(self.spark, self.folder / name).state()["bytes"]
            for name in live_names
        ], len(live_names) - 2
        start = next(
            (
                i
                for i in range(start)
                if sizes[i] <= COMPACTION_RATIO * sum(sizes[i + 1 :])
            ),
            start,
        )
        with self._next_run(f"@{_parse_first_run_number(live_names[start])}") as run:
            compaction_source = replace(
                run, earlier_folders=run.earlier_folders[start:]
            )
            for table in self.tables:
                run.write(table, compaction_source.read(table))
