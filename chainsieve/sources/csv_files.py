"""Read and write CSV datasets (folders of part files) and single named CSV files in the RFC 4180 dialect."""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from chainsieve.schemas import CHAIN, STRING, make_schema
from chainsieve.session import get_shuffle_partitions
from chainsieve.sources.files import Folder, split_path
from chainsieve.sources.tables import empty_table
from chainsieve.sources.versions import resolve_current_version, new_version

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable and are each read by a single task, so limit their size.
    "maxRecordsPerFile": 500_000,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}
STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}
PERMISSIVE_OPTIONS = {"enforceSchema": True, "mode": "PERMISSIVE"}

# Spark reads a quoted empty field as null unless nullValue is set to another string. This sentinel is never written.
NULL_SENTINEL = "\0null\0"

NESTED_TYPES = (ArrayType, MapType, StructType)


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, NESTED_TYPES)]


def flat_schema(schema: StructType) -> StructType:
    """Return the schema as stored in CSV, with nested columns typed as strings."""
    return make_schema(
        schema, **{field.name: STRING for field in _nested_fields(schema)}
    )


def serialize_nested(df: DataFrame) -> DataFrame:
    """Serialize every array, map and struct column to a JSON string."""
    return df.withColumns(
        {field.name: F.to_json(field.name) for field in _nested_fields(df.schema)}
    )


def parse_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types declared in ``schema``; invalid values become null."""

    def parse_field(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        return (
            F.from_json(field.name, field.dataType)
            if is_nested
            else F.col(field.name).try_cast(field.dataType)
        )

    return df.withColumns(
        {field.name: parse_field(field) for field in schema if field.name in df.columns}
    )


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keep_empty: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or dataset with the given schema, including nested types, or infer the schema if omitted.

    Empty strings become null unless ``keep_empty`` is set, which distinguishes ``""`` from an unquoted empty field.
    A header or row that does not match the schema is an error, unless overridden by the Spark reader ``options``.
    """
    null_value = NULL_SENTINEL if keep_empty else ""
    reader = spark.read.options(
        **(READ_OPTIONS | STRICT_OPTIONS | options), nullValue=null_value
    )
    path = resolve_current_version(spark, path)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    flat_df = reader.csv(path, schema=flat_schema(schema))
    return parse_text_columns(flat_df, StructType(_nested_fields(schema))).select(
        schema.names
    )


def sink_csv_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a CSV dataset as new files, each with one header; nested values are serialized to JSON."""
    serialize_nested(df).write.options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(
        path, mode="append"
    )


def sink_csv_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically replace a CSV dataset with a new version."""
    with new_version(df.sparkSession, path) as version_dir:
        sink_csv_append(df, version_dir, partition_by)


def _header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()


def _write_file_per_key(
    df: DataFrame, key: str, staging: Folder, required_values: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Write one complete file per value of the string column ``key``, and yield ``(value, path)`` pairs.

    If the file system supports concat, any number of tasks write a file's parts. Otherwise each file is written by
    a single task, with all files written in parallel. No rows pass through the driver.
    """
    # Key values can be any string, including empty, so hex-encode them to get safe partition folder names.
    encoded_df = serialize_nested(df).withColumn(key, F.concat(F.lit("x"), F.hex(key)))
    supports_concat = staging.can_splice()
    if supports_concat:
        options = WRITE_OPTIONS | {"header": False}
    else:
        encoded_df = encoded_df.repartition(get_shuffle_partitions(staging.spark), key)
        options = WRITE_OPTIONS | {"maxRecordsPerFile": 0}
    encoded_df.write.options(**options).partitionBy(key).csv(
        staging.path, mode="append"
    )
    written_values = {
        bytes.fromhex(name.removeprefix(f"{key}=x")).decode()
        for name in staging.names()
    }
    for value in sorted({*required_values, *written_values}):
        partition = Folder(
            staging.spark, staging / f"{key}=x{value.encode().hex().upper()}"
        )
        is_complete = value in written_values and not supports_concat
        yield value, (
            partition / partition.names()[0]
            if is_complete
            else partition.splice(_header(df.drop(key).columns))
        )


def sink_single_csv(df: DataFrame, target: str) -> None:
    """Publish a DataFrame as a single CSV file at ``target``, replacing any existing file."""
    folder, name = split_path(df.sparkSession, target)
    with folder.draft() as staging_dir:
        keyed_df = df.withColumn("file_key", F.lit(""))
        ((_, staged_file),) = _write_file_per_key(
            keyed_df, "file_key", Folder(df.sparkSession, staging_dir), [""]
        )
        folder.replace_file(name, staged_file)


class ChainFiles:
    """A folder with one named CSV file per chain: ``<prefix>_<chain>.csv``.

    Files are splittable on read only with ``line_breaks=False``, which requires that no field contains a line break.
    """

    def __init__(
        self, spark: SparkSession, path: str, prefix: str, line_breaks: bool = True
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.prefix = f"{prefix}_"
        self.line_breaks = line_breaks

    def paths(self) -> dict[str, str]:
        """Return the published file paths, keyed by chain."""
        names = self.folder.names(f"{self.prefix}*.csv")
        return {
            unquote(name.removeprefix(self.prefix).removesuffix(".csv")): self.folder
            / name
            for name in names
        }

    def publish(self, df: DataFrame, chains: Iterable[str] = ()) -> None:
        """Overwrite the file of every chain in ``df``; any of ``chains`` with no rows gets a header-only file."""
        with self.folder.draft() as staging_dir:
            for chain, staged_file in _write_file_per_key(
                df, "chain", Folder(self.spark, staging_dir), chains
            ):
                self.folder.replace_file(
                    f"{self.prefix}{quote(chain, safe='')}.csv", staged_file
                )

    def read(self, schema: StructType) -> DataFrame:
        """Read all files, prepending a ``chain`` column derived from each file name."""
        options = {} if self.line_breaks else {"multiLine": False, "lineSep": "\n"}
        return scan_chain_files(self.spark, self.paths(), schema, **options)


def scan_chain_files(
    spark: SparkSession,
    paths_by_chain: dict[str, str],
    schema: StructType,
    **options: str | bool,
) -> DataFrame:
    """Read and union one CSV file per chain, keeping empty strings distinct from nulls."""
    chain_dfs = [
        scan_csv_typed(spark, path, schema, keep_empty=True, **options).select(
            F.lit(chain).alias("chain"), "*"
        )
        for chain, path in paths_by_chain.items()
    ]
    return (
        reduce(DataFrame.union, chain_dfs)
        if chain_dfs
        else empty_table(spark, make_schema(CHAIN, schema))
    )
