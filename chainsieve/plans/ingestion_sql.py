"""DuckDB SQL equivalents of the ingestion jobs."""

from chainsieve.plans.shared_sql import TRANSACTION_FIELDS, try_cast_integer, number
from chainsieve.schemas import WALLETS

_FIELD = '("([^"]|"")*"|[^",]*)'
_HEADER = TRANSACTION_FIELDS.replace(" ", "")

_SPLIT_LINES = f"""(
SELECT *, CASE WHEN status = 'ok' THEN [
           nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END AS texts
FROM (SELECT *, CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
                     WHEN line = '{_HEADER}' THEN 'header'
                     WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD}){{9}}') THEN 'ok'
                     ELSE 'malformed' END AS status
      FROM transaction_lines))"""

PARSED_LINES = f"""
SELECT line_id, chain, status, texts[1] AS _id, {try_cast_integer("texts[2]")} AS block_number,
       {try_cast_integer("texts[3]")} AS block_timestamp, texts[4] AS from_address, texts[5] AS gas, texts[6] AS gas_price,
       texts[7] AS hash, texts[8] AS to_address, texts[9] AS value, {try_cast_integer("texts[10]", "INT")} AS receipt_status
FROM {_SPLIT_LINES}"""

INFERRED_COLUMN_TYPES = f"""
SELECT chain, string_split('{_HEADER}', ',')[place] AS column_name, place::INT AS column_position,
       count(text) AS filled, count({try_cast_integer("text")}) AS integers, count({number("text")}) AS numbers,
       CASE WHEN filled = 0 OR filled > numbers THEN 'string'
            WHEN integers = filled THEN 'bigint' ELSE 'double' END AS inferred_type
FROM (SELECT chain, unnest(texts) AS text, unnest(range(1, 11)) AS place FROM {_SPLIT_LINES} WHERE status = 'ok')
GROUP BY chain, place"""

_OBJECTS = """(
SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM wallet_documents)
WHERE json_type(doc) = 'OBJECT')"""


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN json_extract_string(doc, '$.{key}') END"


def _json_key_count(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'OBJECT' THEN len(json_keys(doc, '$.{key}'))::INT END"


DOCUMENT_SUMMARIES = f"""(
SELECT dump_id, dumped_at, doc, {_json_string("_id")} AS _id, {_json_string("chainId")} AS chain_id, {_json_string("address")} AS address,
       CASE WHEN json_type(doc, '$.balanceInUSD') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(doc, '$.balanceInUSD') AS DOUBLE) END AS balance_in_usd,
       {_json_key_count("dailyAllTransactions")} AS active_days, {_json_key_count("balanceChangeLogs")} AS balance_changes
FROM {_OBJECTS})"""

SELECTED_WALLET_DOCUMENTS = f"""
SELECT * EXCLUDE (dumped_at, doc) FROM {DOCUMENT_SUMMARIES}
WHERE chain_id IN ('0x1', '0x38', '0x89')
  AND list_has_all(json_keys(doc), ['dailyAllTransactions', 'balanceChangeLogs'])"""

WALLET_DOCUMENT_FIELDS = f"""
SELECT field, json_type, count(*) AS document_count, count(*) / (SELECT count(*) FROM {_OBJECTS}) AS share,
       field = '_id' OR lower(field) IN {tuple(name.replace("_", "") for name in WALLETS.names[1:])} AS exported
FROM (SELECT field, CASE json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
                        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
      FROM (SELECT doc, unnest(json_keys(doc)) AS field FROM {_OBJECTS}))
GROUP BY field, json_type"""
