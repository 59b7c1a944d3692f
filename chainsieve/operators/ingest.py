"""Parse raw lines of a repeatedly appended CSV export into typed transactions, and profile their columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.csv_lines import classify_line, split_raw_fields, unquote
from chainsieve.functions.numbers import finite_number, whole_number
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import STRING, TRANSACTION_EXPORT
from chainsieve.sources.scratch import Measured

FIELDS = TRANSACTION_EXPORT.names

# Fields required to build features.
NEEDED_FIELDS = ["_id", "from_address", "to_address", "value", "block_timestamp"]


def _extract_fields(classified_lines: DataFrame) -> DataFrame:
    fields = F.when(F.col("status") == "ok", split_raw_fields(F.col("line")))
    # Use a generator so that predicate pushdown cannot duplicate the split expression in downstream filters.
    return classified_lines.withColumn("fields", F.explode(F.array(fields)))


def _split_lines(lines: DataFrame) -> DataFrame:
    return _extract_fields(
        lines.withColumn("status", classify_line(F.col("line"), FIELDS))
    )


def cast_export_fields(get_field_text: Callable[[str], Column]) -> dict[str, Column]:
    """Cast the ten export fields from text to their schema types. Invalid numbers become null."""
    numeric_types = {
        field.name: field.dataType
        for field in TRANSACTION_EXPORT
        if field.dataType != STRING
    }
    return {
        name: (
            whole_number(get_field_text(name), numeric_types[name])
            if name in numeric_types
            else get_field_text(name)
        )
        for name in FIELDS
    }


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``status`` and ten typed fields, which are null unless the status is ``ok``."""
    typed_columns = cast_export_fields(
        lambda name: unquote(F.get("fields", FIELDS.index(name)))
    )
    return _split_lines(lines).withColumns(typed_columns).drop("fields")


def detect_nonstandard_layouts(first_lines: DataFrame) -> DataFrame:
    """Return files whose header is neither the standard export header nor a prefix of it.

    A line counts as a header if it consists of distinct, simple column names, at least two of which are export fields.
    """
    names = F.col("names")
    is_header = (
        F.forall(
            names,
            lambda name: F.coalesce(name.rlike(r"\A[A-Za-z_][\w .:-]*\z"), F.lit(True)),
        )
        & (F.size(F.array_distinct(names)) == F.size(names))
        & (F.size(F.array_intersect(names, F.lit(FIELDS))) >= 2)
    )
    return first_lines.where(
        is_header & ~F.lit(",".join(FIELDS)).startswith(F.col("first_line"))
    )


def parse_by_layout(lines: DataFrame, layouts: Measured) -> DataFrame:
    """Parse like `parse_transaction_lines`, but read files from `detect_nonstandard_layouts` by their own headers."""
    if not layouts.rows:
        return parse_transaction_lines(lines)
    with_layout = lookup_join(lines, layouts, ["source_file"], "left").fillna(
        {"first_line": ",".join(FIELDS)}
    )
    with_names = with_layout.withColumn("names", F.coalesce("names", F.lit(FIELDS)))
    classified_lines = with_names.withColumn(
        "status", classify_line(F.col("line"), F.col("first_line"))
    )
    typed_columns = cast_export_fields(
        lambda name: unquote(
            F.get("fields", (F.array_position("names", name) - 1).cast("int"))
        )
    )
    return (
        _extract_fields(classified_lines)
        .withColumns(typed_columns)
        .select(*lines.columns, "status", *FIELDS)
    )


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set the raw text to null for all but malformed lines, which halves the storage size."""
    return parsed.withColumn(
        "line", F.when(F.col("status") == "malformed", F.col("line"))
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the chain and parsed fields of well-formed lines."""
    return parsed.where(F.col("status") == "ok").select("chain", *FIELDS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw malformed lines to be quarantined."""
    return parsed.where(F.col("status") == "malformed").drop("status", *FIELDS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per chain and column."""
    cells = _split_lines(lines).select(
        "chain", F.posexplode("fields").alias("position", "field")
    )
    text = F.col("text")
    counts = (
        cells.withColumn("text", unquote(F.col("field")))
        .groupBy("chain", "position")
        .agg(
            F.count(text).alias("filled"),
            F.count(whole_number(text)).alias("integers"),
            F.count(finite_number(text)).alias("numbers"),
        )
    )
    inferred_type = F.expr(
        "CASE WHEN filled = 0 OR filled > numbers THEN 'string' WHEN integers = filled THEN 'bigint' ELSE 'double' END"
    )
    return counts.select(
        "chain",
        F.lit(FIELDS)[F.col("position")].alias("column_name"),
        (F.col("position") + 1).alias("column_position"),
        "filled",
        "integers",
        "numbers",
        inferred_type.alias("inferred_type"),
    )
