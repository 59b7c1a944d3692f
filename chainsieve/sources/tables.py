"""Read typed source tables and write Parquet results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsieve.schemas import TABLES
from chainsieve.sources.files import Folder
from chainsieve.sources.versions import resolve_current_version, new_version

# Tables imported one chain at a time have a subdirectory with this prefix per chain.
CHAIN_FOLDER_PREFIX = "of-"


def scan_documents(
    spark: SparkSession,
    path: str | list[str] | None,
    schema: StructType | str | None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read sparse documents, filling missing fields with null and ignoring fields outside the schema.

    Supports any Spark data source, such as ``json`` dumps or a document database connector with its options.
    If ``schema`` is None, the source's schema is used.
    """
    return spark.read.load(path, format=source_format, schema=schema, **options)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def resolve_current_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the current version path of each of a table's imports, or the table path if it is unversioned."""
    table_folder = Folder(spark, table_path(data_dir, name))
    import_dirs = table_folder.names(f"{{version=,{CHAIN_FOLDER_PREFIX}}}*")
    if not import_dirs:
        return [table_folder.path]
    datasets = {
        (
            table_folder / subdir
            if subdir.startswith(CHAIN_FOLDER_PREFIX)
            else table_folder.path
        )
        for subdir in import_dirs
    }
    return [resolve_current_version(spark, dataset) for dataset in sorted(datasets)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the source tables with its declared schema."""
    return scan_documents(
        spark, resolve_current_paths(spark, data_dir, name), TABLES[name]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, partition_columns: Sequence[str]
) -> DataFrame:
    """Read Parquet partitioned by non-null string columns, restoring the empty strings Spark writes as null."""
    restored_columns = {
        column: F.coalesce(column, F.lit("")) for column in partition_columns
    }
    return (
        scan_documents(spark, path, schema)
        .withColumns(restored_columns)
        .select(schema.names)
    )


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new version of a Parquet table, partitioned by the given string columns, and read it back."""
    spark = df.sparkSession
    with new_version(spark, path) as version_path:
        df.write.parquet(version_path, mode="append", partitionBy=list(partition_by))
    return read_partitioned(
        spark, resolve_current_version(spark, path), df.schema, partition_by
    )
