"""Read raw transaction CSV files, partitioned into ``chain=<name>`` folders, as lines of text."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from chainsieve.schemas import LONG, STRING, make_schema
from chainsieve.sources.files import Folder
from chainsieve.sources.tables import empty_table

LINES_SCHEMA = make_schema(
    chain=STRING, source_file=STRING, written_at=LONG, line=STRING
)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read every line with its chain and file metadata (`LINES_SCHEMA`), using a batch or streaming reader.

    Lines are independent, so large files are split across tasks. Both LF and CRLF line endings are stripped;
    any other carriage return is kept as part of the line.
    """
    lines_df = reader.schema(make_schema(value=STRING, chain=STRING)).text(
        path, lineSep="\n"
    )
    if not lines_df.isStreaming and not lines_df.inputFiles():
        return empty_table(lines_df.sparkSession, LINES_SCHEMA)
    return lines_df.selectExpr(
        "chain",
        "_metadata.file_path AS source_file",
        "unix_seconds(_metadata.file_modification_time) AS written_at",
        "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS line",
    )


def discover_chains(spark: SparkSession, path: str) -> list[str]:
    """List the chains that have a partition folder, even if it contains no valid lines."""
    return [
        unquote(name.removeprefix("chain="))
        for name in Folder(spark, path).names("chain=*")
    ]
