"""Parse raw JSON wallet dumps into typed rows and flatten their map columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from chainsieve.chains import EXTRACT_CHAIN_IDS
from chainsieve.functions.addresses import ascii_lower
from chainsieve.functions.json_values import json_type, object_members, typed_value
from chainsieve.operators.copies import first_per_key
from chainsieve.operators.extracts import WALLET_HISTORIES, filter_chains
from chainsieve.schemas import WALLET_DOCUMENTS, WALLETS, source_key
from chainsieve.sources.scratch import materialize


def _wallet_column(name: str) -> Column:
    return typed_value(
        F.col("members")[source_key("wallets", name)], WALLETS[name].dataType
    )


def _parse_json_members(dumps: DataFrame) -> DataFrame:
    # explode() blocks predicate pushdown, which would duplicate the JSON parsing in downstream filters.
    return dumps.withColumn(
        "members", F.explode(F.array(object_members(F.col("body"))))
    )


def _select_typed_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "dump_id",
        "dumped_at",
        *(_wallet_column(name).alias(name) for name in WALLETS.names),
    )


def select_wallet_documents(
    dumps: DataFrame, chain_ids: Sequence[str] = EXTRACT_CHAIN_IDS
) -> DataFrame:
    """Return typed rows for documents on the given chains that have both history keys, even with null values."""
    parsed = _parse_json_members(dumps)
    for history_field in WALLET_HISTORIES:
        parsed = parsed.where(
            F.map_contains_key("members", source_key("wallets", history_field))
        )
    return filter_chains(_select_typed_columns(parsed), chain_ids)


def parse_documents_with_id(dumps: DataFrame) -> DataFrame:
    """Return typed rows for dumps whose body is a JSON object with a string ``_id``."""
    return _select_typed_columns(_parse_json_members(dumps)).where(
        F.col("_id").isNotNull()
    )


def unreadable_dumps(dumps: DataFrame) -> DataFrame:
    """Return the dumps whose body is not a single complete JSON object."""
    return dumps.where(object_members(F.col("body")).isNull())


def select_dumps_without_id(dumps: DataFrame) -> DataFrame:
    """Return the dumps that `parse_documents_with_id` filters out."""
    return (
        _parse_json_members(dumps)
        .where(_wallet_column("_id").isNull())
        .select(WALLET_DOCUMENTS.names)
    )


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the latest version of each ``_id`` by ``dumped_at``, breaking ties by highest ``dump_id``."""
    return first_per_key(documents, ["_id"], F.desc("dumped_at"), F.desc("dump_id"))


def profile_document_fields(dumps: DataFrame) -> DataFrame:
    """Count documents by top-level key and JSON type, and flag the keys included in the export."""
    objects = _parse_json_members(dumps).where(F.col("members").isNotNull())
    typed_keys = F.transform(
        F.map_entries("members"),
        lambda member: F.struct(
            member["key"].alias("field"), json_type(member["value"]).alias("json_type")
        ),
    )
    # Append one null entry per document so the same pass also computes the total document count.
    entries = objects.select(F.inline(F.array_append(typed_keys, F.lit(None))))
    counts = materialize(
        entries.groupBy("field", "json_type").agg(F.count("*").alias("document_count"))
    ).df
    total_documents = (
        counts.where(F.col("field").isNull()).select("document_count").scalar()
    )
    exported_keys = [name.replace("_", "") for name in WALLETS.names if name != "_id"]
    return counts.where(F.col("field").isNotNull()).withColumns(
        {
            "share": F.col("document_count") / total_documents,
            "exported": (F.col("field") == "_id")
            | ascii_lower(F.col("field")).isin(exported_keys),
        }
    )


def flatten_map_columns(wallets: DataFrame) -> DataFrame:
    """Explode every map column into one row per leaf entry; ``inner_key`` is null for non-nested maps."""

    def build_entries_sql(name: str, map_type: MapType) -> str:
        is_nested = isinstance(map_type.valueType, MapType)
        inner = (
            "map_entries(e.value)"
            if is_nested
            else "array(struct(string(NULL), e.value))"
        )
        inner = (
            f"CAST({inner} AS array<struct<inner_key: string, entry_value: double>>)"
        )
        outer = f"transform(map_entries({name}), e -> struct('{name}' AS field, e.key AS outer_key, {inner} AS held))"
        return f"coalesce({outer}, array())"

    array_exprs = [
        build_entries_sql(field.name, field.dataType)
        for field in wallets.schema
        if isinstance(field.dataType, MapType)
    ]
    outer_entries = wallets.selectExpr(
        "_id", f"inline_outer(concat({', '.join(array_exprs)}))"
    )
    return outer_entries.select("_id", "field", "outer_key", F.inline("held"))
