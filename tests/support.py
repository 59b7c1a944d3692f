"""Helpers for building test data and comparing results."""

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsieve.schemas import TABLES

START = 1696896000


def transaction(
    _id, sender, receiver, value="1", offset=0, chain="ethereum", **fields
) -> dict:
    """Build a successful transaction row timestamped ``offset`` seconds after `START`."""
    timestamp = None if offset is None else START + offset
    row = {
        "_id": _id,
        "chain": chain,
        "from_address": sender,
        "to_address": receiver,
        "value": value,
    }
    return {**row, "block_timestamp": timestamp, "receipt_status": 1, **fields}


def make_request(
    request_id, transaction_type, space, with_user, user="user", offset=0
) -> dict:
    """Build a screening request row received ``offset`` seconds after `START`."""
    row = {
        "request_id": request_id,
        "received_at": START + offset,
        "user_address": user,
    }
    return {
        **row,
        "transaction": transaction_type,
        "space": space,
        "with_user": with_user,
    }


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null.

    ``schema`` can be a StructType, a DDL string or the name of a source table.
    """
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Iterable) -> None:
    """Atomically write rows of a source table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, TABLES[table_name]), temp_path)
    temp_path.replace(path)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write every source table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            assert _values_equal(
                left, right, tolerance
            ), f"{left!r} is not {right!r} in\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert (
        to_arrow_schema(actual.schema).types == expected.schema.types
    ), expected.schema
    assert_same_rows(actual, (row.values() for row in expected.to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def create_in_memory_database(df: DataFrame, table_name: str) -> str:
    """Write ``df`` to a table in a new embedded, in-memory Derby database and return the JDBC URL."""
    jvm = df.sparkSession._jvm
    jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    df.write.jdbc(url, table_name)
    return url
