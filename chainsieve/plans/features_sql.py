"""DuckDB reference queries for the feature jobs."""

from chainsieve.plans.shared_sql import (
    AMOUNT,
    DISTINCT_TRANSACTIONS,
    ISO_FORMAT,
    transaction_legs_sql,
    normalize_address_sql,
    epoch_to_timestamp,
    number,
)


def _gaps_sql(transactions: str, group_by: str) -> str:
    return f"""(
        SELECT *, {AMOUNT} AS amount, block_timestamp - lag(block_timestamp) OVER (
                      PARTITION BY {group_by}, user_address, direction ORDER BY block_timestamp NULLS LAST, _id) AS gap
        FROM ({transaction_legs_sql(transactions)}) WHERE user_address IS NOT NULL)"""


def build_features_sql(transactions: str, group_by: str = "chain") -> str:
    """Build the query for the 17 features of every sender and receiver per group, including the null address."""
    return f"""
WITH source AS (SELECT * FROM {transactions}),
sides AS (
    SELECT {group_by}, user_address, direction, count(_id) AS degree, count(DISTINCT other) AS partners,
           avg(amount) AS mean, if(min(amount) = max(amount), 0, stddev_samp(amount)) AS deviation,
           count(_id) / nullif(count(DISTINCT block_timestamp), 0) AS rate,
           sum(amount) FILTER (to_address IS NULL OR to_address = '0') AS unreceived,
           sum(amount) / nullif(max(gap), 0) AS velocity, velocity / nullif(max(gap), 0) AS acceleration
    FROM {_gaps_sql("source", group_by)} GROUP BY {group_by}, user_address, direction)
SELECT {group_by}, user_address,
       coalesce(i.degree, 0) AS user_in_degree, coalesce(o.degree, 0) AS user_out_degree,
       coalesce(i.partners, 0) AS user_unique_in_degree, coalesce(o.partners, 0) AS user_unique_out_degree,
       coalesce(i.mean, 0) AS user_mean_in, coalesce(o.mean, 0) AS user_mean_out,
       coalesce(i.deviation, 0) AS user_stddev_in, coalesce(o.deviation, 0) AS user_stddev_out,
       coalesce(i.rate, 0) AS num_in_transactions_per_timestamp,
       coalesce(o.rate, 0) AS num_out_transactions_per_timestamp,
       coalesce(i.rate, 0) AS in_transaction_rate, coalesce(o.rate, 0) AS out_transaction_rate,
       coalesce(o.unreceived, 0) AS balance,
       coalesce(i.velocity, 0) AS in_velocity, coalesce(o.velocity, 0) AS out_velocity,
       coalesce(i.acceleration, 0) AS in_acceleration, coalesce(o.acceleration, 0) AS out_acceleration
FROM (SELECT DISTINCT {group_by}, user_address FROM ({transaction_legs_sql("source")}))
LEFT JOIN (SELECT * FROM sides WHERE direction = 'in') i USING ({group_by}, user_address)
LEFT JOIN (SELECT * FROM sides WHERE direction = 'out') o USING ({group_by}, user_address)"""


def build_non_null_features_sql(transactions: str, group_by: str = "chain") -> str:
    """Build the same query as `build_features_sql`, excluding the null address."""
    return f"SELECT * FROM ({build_features_sql(transactions, group_by)}) WHERE user_address IS NOT NULL"


ADDRESS_FEATURES = build_features_sql("block_transactions")

CLEAN_ADDRESS_FEATURES = build_non_null_features_sql(f"""(
    SELECT * REPLACE ({normalize_address_sql("from_address")} AS from_address, {normalize_address_sql("to_address")} AS to_address)
    FROM {DISTINCT_TRANSACTIONS} WHERE receipt_status = 1)""")

WEEKLY_ADDRESS_FEATURES = build_non_null_features_sql(
    f"""(SELECT *, date_trunc('week', {epoch_to_timestamp("block_timestamp")})::DATE AS week_start
         FROM block_transactions WHERE block_timestamp IS NOT NULL)""",
    "chain, week_start",
)

TOKEN_TRANSFER_FEATURES = build_non_null_features_sql(
    "(SELECT *, transaction_hash AS _id FROM token_transfers)", "contract_address"
)

DIRECTION_TOTALS = f"""
SELECT chain, user_address, direction, count(*) AS tx_count, count(DISTINCT block_timestamp) AS distinct_timestamps,
       sum(amount) AS total_amount, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       max(gap) AS max_gap_seconds
FROM {_gaps_sql("block_transactions", "chain")} GROUP BY ALL"""

TRANSACTION_GAPS = f"""
SELECT chain, user_address, direction, _id, block_timestamp, gap AS gap_seconds
FROM {_gaps_sql("block_transactions", "chain")}"""

TYPED_TRANSACTIONS = f"""
SELECT chain, _id, {AMOUNT} AS amount, {number("gas")} AS gas, {number("gas_price")} AS gas_price,
       strftime({epoch_to_timestamp("block_timestamp")}, {ISO_FORMAT}) AS block_time,
       CASE WHEN strftime(parsed, {ISO_FORMAT}) = item_timestamp THEN epoch(parsed)::BIGINT END AS stored_at,
       stored_at - block_timestamp AS delay_seconds
FROM (SELECT *, try_strptime(item_timestamp, {ISO_FORMAT}) AS parsed FROM block_transactions)"""

QUALITY_REPORT = f"""
SELECT chain, {epoch_to_timestamp("block_timestamp")}::DATE AS block_date, count(*) AS row_count,
       count(*) - count(DISTINCT _id) AS extra_copies,
       count(*) FILTER (receipt_status = 0) AS failed, count(*) FILTER (receipt_status IS NULL) AS no_receipt,
       count(*) FILTER (to_address IS NULL OR to_address = '0') AS no_receiver,
       count(*) FILTER (NOT regexp_full_match(coalesce(from_address, ''), '0x[0-9a-f]{{40}}')
                        OR NOT regexp_full_match(to_address, '0|0x[0-9a-f]{{40}}')) AS odd_address,
       count(*) - count({AMOUNT}) AS bad_amount
FROM block_transactions GROUP BY ALL"""

COUNTERPARTY_EDGES = f"""
WITH edges AS (
    SELECT chain, from_address, to_address, count(*) AS tx_count, sum({AMOUNT}) AS total_amount,
           min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
    FROM {DISTINCT_TRANSACTIONS} WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM edges r WHERE r.chain = e.chain AND r.from_address = e.to_address
                                          AND r.to_address = e.from_address) AS reciprocal
FROM edges e"""

NET_FLOWS = f"""
SELECT chain, user_address,
       coalesce(sum({AMOUNT}) FILTER (direction = 'in' AND receipt_status = 1), 0) AS received,
       coalesce(sum({AMOUNT}) FILTER (direction = 'out' AND receipt_status = 1), 0) AS sent,
       coalesce(sum({number("gas_price")} * {number("receipt_gas_used")}) FILTER (direction = 'out'), 0) AS fees,
       received - sent - fees AS net
FROM ({transaction_legs_sql(DISTINCT_TRANSACTIONS)}) WHERE user_address IS NOT NULL GROUP BY chain, user_address"""

EXACT_TOKEN_BALANCES = f"""
SELECT contract_address, user_address,
       sum(if(direction = 'in', value, '0')::BIGNUM)::VARCHAR AS received,
       sum(if(direction = 'out', value, '0')::BIGNUM)::VARCHAR AS sent,
       if(received = sent, '0', (received::BIGNUM - sent::BIGNUM)::VARCHAR) AS net
FROM ({transaction_legs_sql("(SELECT DISTINCT * FROM token_transfers)")})
WHERE user_address IS NOT NULL AND regexp_full_match(value, '[0-9]{{1,78}}')
GROUP BY contract_address, user_address"""

LENDING_ACTIVITY = """
SELECT wallet, reserve,
       translate(event_type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS event_type,
       count(*) AS event_count, count(DISTINCT contract_address) AS pools,
       sum(amount) FILTER (isfinite(amount)) AS total_amount, max(amount) FILTER (isfinite(amount)) AS max_amount,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM (SELECT DISTINCT * FROM lending_events) WHERE wallet IS NOT NULL GROUP BY 1, 2, 3"""

ENRICHED_TRANSACTIONS = f"""
WITH markets AS (SELECT address, decimals, price FROM tokens QUALIFY _id = min(_id) OVER (PARTITION BY address)),
contracts AS (SELECT * FROM smart_contracts QUALIFY _id = min(_id) OVER (PARTITION BY chain_id, address)),
effects AS (
    SELECT transaction_hash, kind, CASE WHEN isfinite(usd) THEN usd END AS worth FROM (
        SELECT transaction_hash, 'transfer' AS kind, {AMOUNT} / pow(10, decimals) * price AS usd
        FROM (SELECT DISTINCT * FROM token_transfers) LEFT JOIN markets ON address = contract_address
        UNION ALL
        SELECT transaction_hash, 'lending', amount * price
        FROM (SELECT DISTINCT * FROM lending_events) LEFT JOIN markets ON address = reserve))
SELECT chain, t._id, hash, c._id IS NOT NULL AS is_contract, c.name AS contract_name,
       count(*) FILTER (kind = 'transfer') AS transfer_count, sum(worth) FILTER (kind = 'transfer') AS transfer_usd,
       count(*) FILTER (kind = 'lending') AS lending_count, sum(worth) FILTER (kind = 'lending') AS lending_usd,
       count(kind) - count(worth) AS unpriced_count
FROM {DISTINCT_TRANSACTIONS} t
LEFT JOIN contracts c ON c.address = to_address AND c.chain_id = CASE chain
    WHEN 'ethereum' THEN '0x1' WHEN 'polygon' THEN '0x89' WHEN 'arbitrum' THEN '0xa4b1' WHEN 'fantom' THEN '0xfa' END
LEFT JOIN effects ON transaction_hash = CASE chain WHEN 'ethereum' THEN hash END
GROUP BY ALL"""
