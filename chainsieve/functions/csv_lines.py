"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates malformed quoting, and an unclosed quote can consume subsequent lines. These
expressions validate each line independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with embedded quotes escaped by doubling, or contains no quotes.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def classify_line(line: Column, header: Sequence[str] | Column) -> Column:
    """Classify a line as ``blank``, ``header``, ``ok`` (valid quoting and field count) or ``malformed``.

    Pass ``header`` as a sequence of field names, or as a column of header lines if it varies by row.
    """
    if isinstance(header, Column):
        has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
        is_header = line == header
        is_valid = has_valid_quoting & (
            F.size(split_raw_fields(line)) == F.size(split_raw_fields(header))
        )
    else:
        is_header = line == ",".join(header)
        is_valid = line.rlike(
            rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(header) - 1}}}\z"
        )
    is_blank = line.isNull() | (F.trim(line) == "")
    return (
        F.when(is_blank, "blank")
        .when(is_header, "header")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty, whether quoted or not."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
