"""Materialize intermediate DataFrames to shared storage and track their size statistics."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from chainsieve.session import get_broadcast_threshold
from chainsieve.sources.files import Folder

logger = logging.getLogger(__name__)

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    df: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.df.sparkSession)

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame for the right side of a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.df) if self.is_small else self.df

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the same size bounds."""
        return replace(self, df=self.df.select(*columns))

    def where(self, condition: Column | str) -> "Measured":
        """Filter rows, keeping the same size bounds."""
        return replace(self, df=self.df.where(condition))


def as_dataframe(table: DataFrame | Measured) -> DataFrame:
    """Unwrap a `Measured` table, or return a plain DataFrame unchanged."""
    return table.df if isinstance(table, Measured) else table


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chainsieve-"))
    return context.getCheckpointDir()


def _column_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _column_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + nvl(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * nvl(array_size({column}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"16 + nvl(octet_length(to_json({column})), 0)"
    return "8"


def _size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _column_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum(16L + {row_bytes}), 0) AS size"
    )


def measure(df: DataFrame) -> Measured:
    """Compute the row count and size of a DataFrame that is cheap to recompute."""
    return Measured(df, *df.agg(*_size_aggregates(df)).first())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It can guide planning but is not a bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_intermediate_folder(spark: SparkSession) -> str:
    if scoped_path := _scoped_folder.get():
        return scoped_path
    if spark.sparkContext not in _application_folders:
        _application_folders[spark.sparkContext] = Folder(
            spark, get_shared_root(spark)
        ).draft_until_exit()
    return _application_folders[spark.sparkContext]


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, or a new shared path kept until the application or temporary scope ends."""
    return (
        str(output_dir)
        if output_dir
        else f"{_get_intermediate_folder(spark)}/{uuid.uuid4().hex}"
    )


def _materialize_in(folder: str, df: DataFrame) -> Measured:
    path = f"{folder}/{uuid.uuid4().hex}"
    observation = Observation()
    writer = df.observe(observation, *_size_aggregates(df)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized = Measured(
        df.sparkSession.read.schema(df.schema).parquet(path), **observation.get
    )
    logger.debug(
        "stored %d rows and %d bytes of %s",
        materialized.rows,
        materialized.size,
        df.columns,
    )
    return materialized


def materialize(df: DataFrame) -> Measured:
    """Write a DataFrame to shared storage, collecting size statistics during the write, and read it back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate sizes. The files
    are kept until the application ends or the enclosing `short_lived_tables` block exits.
    """
    return _materialize_in(_get_intermediate_folder(df.sparkSession), df)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], Measured]]:
    """Delete tables materialized within the block on exit, so long-running jobs do not accumulate files.

    Yields a variant of `materialize` for tables that must outlive the block.
    """
    parent_folder = _get_intermediate_folder(spark)
    with Folder(spark, parent_folder).draft() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield partial(_materialize_in, parent_folder)
        finally:
            _scoped_folder.reset(token)


def run_iterations(spark: SparkSession, iterations: Iterator[DataFrame]) -> Measured:
    """Run an iterative algorithm that yields a result per iteration, and materialize the final result.

    An iteration's tables are deleted once the next one finishes, which limits disk usage to two iterations.
    """
    with short_lived_tables(spark) as materialize_in_parent, ExitStack() as cleanup:
        root, previous_scope = (
            Folder(spark, _get_intermediate_folder(spark)),
            ExitStack(),
        )
        while True:
            current_scope = cleanup.enter_context(ExitStack())
            _scoped_folder.set(current_scope.enter_context(root.draft()))
            if (next_result := next(iterations, None)) is None:
                break
            previous_scope.close()
            result, previous_scope = next_result, current_scope
        return materialize_in_parent(result)
