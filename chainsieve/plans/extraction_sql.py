"""DuckDB reference queries for the export jobs. Exports with JSON columns are tested by parsing them instead."""

from pyspark.sql.types import StructType

from chainsieve import schemas
from chainsieve.plans.shared_sql import TRANSACTION_FIELDS

_CHAIN_FILTER = "chain_id IN ('0x1', '0x38', '0x89')"
_RECENT_FILTER = "block_timestamp >= 1696896000"
_WALLET_FILTER = f"{_CHAIN_FILTER} AND daily_all_transactions IS NOT NULL AND balance_change_logs IS NOT NULL"
_MULTICHAIN_FILTER = """balance_change_logs IS NOT NULL AND daily_number_of_transactions IS NOT NULL
    AND frequency_of_dapp_transactions_in_each_chain IS NOT NULL"""


def _csv_round_trip_columns(schema: StructType) -> str:
    return ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType == schemas.STRING
            else field.name
        )
        for field in schema
    )


def _map_entries(name: str, is_nested: bool) -> str:
    outer = f"(SELECT _id, unnest(map_entries({name})) AS e FROM wallets WHERE {_WALLET_FILTER})"
    inner = (
        "unnest(map_entries(e.value))"
        if is_nested
        else "{'key': NULL::VARCHAR, 'value': e.value}"
    )
    return f"""
        SELECT _id, '{name}' AS field, outer_key, i.key AS inner_key, i.value::DOUBLE AS entry_value
        FROM (SELECT _id, e.key AS outer_key, {inner} AS i FROM {outer})"""


EXPORTED_TRANSACTIONS = f"""
SELECT {_csv_round_trip_columns(schemas.make_schema(schemas.CHAIN, schemas.TRANSACTION_EXPORT))}
FROM block_transactions WHERE {_RECENT_FILTER}"""

EXPORTED_LENDING_EVENTS = f"SELECT {_csv_round_trip_columns(schemas.LENDING_EVENTS)} FROM lending_events WHERE {_RECENT_FILTER}"

EXPORTED_TOKENS = f"SELECT {_csv_round_trip_columns(schemas.TOKENS)} FROM tokens"

EXPORTED_TOKEN_TRANSFERS = (
    f"SELECT {_csv_round_trip_columns(schemas.TOKEN_TRANSFERS)} FROM token_transfers"
)

EXPORT_SIZES = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, count(*) AS source_rows, count(*) FILTER ({condition}) AS exported_rows,
        {column_count} AS exported_columns FROM {table}"""
    for table, condition, column_count in (
        ("wallets", _WALLET_FILTER, 19),
        ("multichain_wallets", _MULTICHAIN_FILTER, 21),
        ("smart_contracts", _CHAIN_FILTER, 26),
        ("block_transactions", _RECENT_FILTER, 10),
        ("lending_events", _RECENT_FILTER, 10),
        ("tokens", "true", 10),
        ("token_transfers", "true", 8),
    )
)

CAPPED_TRANSACTIONS = " UNION ALL ".join(
    f"""SELECT {cap} AS row_cap, chain, {TRANSACTION_FIELDS} FROM block_transactions WHERE {_RECENT_FILTER}
        QUALIFY row_number() OVER (PARTITION BY chain ORDER BY _id) <= {cap}"""
    for cap in (5, 100000)
)

WALLET_ENTRIES = " UNION ALL ".join(
    _map_entries(field.name, field.dataType == schemas.NESTED_AMOUNTS)
    for field in schemas.WALLETS
    if field.dataType in (schemas.COUNTS, schemas.AMOUNTS, schemas.NESTED_AMOUNTS)
)

LISTED_CONTRACT_TRANSFERS = f"""
SELECT * FROM token_transfers WHERE contract_address IN (SELECT address FROM smart_contracts WHERE {_CHAIN_FILTER})"""
