"""DuckDB SQL equivalents of the watchlist jobs."""

from chainsieve.plans.detection_sql import POINTS
from chainsieve.plans.screening_sql import is_listed
from chainsieve.plans.shared_sql import (
    AMOUNT,
    DISTINCT_TRANSACTIONS,
    WATCHLIST_ENTRIES,
    transaction_legs_sql,
)
from chainsieve.schemas import FEATURES

PUBLISHED_ENTRIES = f"SELECT * FROM {WATCHLIST_ENTRIES}"

DIRECT_EXPOSURE = f"""
SELECT chain, user_address, count(DISTINCT other) FILTER (exposed) AS listed_counterparties,
       count(*) FILTER (exposed AND direction = 'in') AS in_count,
       coalesce(sum({AMOUNT}) FILTER (exposed AND direction = 'in'), 0) AS in_amount,
       count(*) FILTER (exposed AND direction = 'out') AS out_count,
       coalesce(sum({AMOUNT}) FILTER (exposed AND direction = 'out'), 0) AS out_amount,
       (in_count + out_count) / count(DISTINCT _id) AS exposed_share
FROM (SELECT *, {is_listed("t.chain", "t.other")} AS exposed FROM ({transaction_legs_sql(DISTINCT_TRANSACTIONS)}) t
      WHERE receipt_status = 1 AND user_address IS NOT NULL AND NOT {is_listed("t.chain", "t.user_address")})
GROUP BY chain, user_address HAVING bool_or(exposed)"""

CROSS_CHAIN_GAPS = f"""
SELECT t.chain, t.user_address, string_agg(DISTINCT l.chain, ',' ORDER BY l.chain) AS listed_chains,
       count(DISTINCT _id) AS tx_count, max(block_timestamp) AS last_seen
FROM ({transaction_legs_sql("block_transactions")}) t JOIN {WATCHLIST_ENTRIES} l ON l.user_address = t.user_address
WHERE NOT {is_listed("t.chain", "t.user_address")} GROUP BY t.chain, t.user_address"""


def _deduplicate_by_min_id(table: str, keys: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY _id = min(_id) OVER (PARTITION BY {keys}))"


LISTED_PROFILES = f"""
SELECT chain, user_address, w.balance_in_usd, w.deposit_in_usd, w.borrow_in_usd,
       m.balance_in_usd AS multichain_balance_in_usd, c._id IS NOT NULL AS is_contract, c.name AS contract_name
FROM (SELECT *, CASE chain WHEN 'ethereum' THEN '0x1' WHEN 'polygon' THEN '0x89'
                           WHEN 'arbitrum' THEN '0xa4b1' WHEN 'fantom' THEN '0xfa' END AS id FROM {WATCHLIST_ENTRIES}) l
LEFT JOIN {_deduplicate_by_min_id("wallets", "chain_id, address")} w ON w.chain_id = l.id AND w.address = user_address
LEFT JOIN {_deduplicate_by_min_id("smart_contracts", "chain_id, address")} c ON c.chain_id = l.id AND c.address = user_address
LEFT JOIN {_deduplicate_by_min_id("multichain_wallets", "address")} m ON m.address = user_address"""

EXTREME_FEATURES = f"""
SELECT chain, user_address,
       (row_number() OVER (PARTITION BY chain, user_address ORDER BY round(abs(z[i]), 6) DESC, i))::INT AS feature_rank,
       {list(FEATURES)}[i] AS feature, x[i] AS feature_value, z[i] AS z_score
FROM ({POINTS}) JOIN {WATCHLIST_ENTRIES} USING (chain, user_address), range(1, {len(FEATURES) + 1}) places(i)
QUALIFY feature_rank <= 3"""

LOOKALIKES = f"""
WITH points AS MATERIALIZED (SELECT *, {is_listed("p.chain", "p.user_address")} AS listed FROM ({POINTS}) p)
SELECT chain, user_address,
       (row_number() OVER (PARTITION BY chain, user_address ORDER BY distance, lookalike_address))::INT
           AS neighbour_rank,
       lookalike_address, distance
FROM (SELECT p.chain, p.user_address, q.user_address AS lookalike_address, round(list_distance(p.z, q.z), 9) AS distance
      FROM points p JOIN points q ON p.chain = q.chain WHERE p.listed AND NOT q.listed)
QUALIFY neighbour_rank <= 10"""
