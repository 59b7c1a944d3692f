"""DuckDB SQL equivalents of the screening jobs."""

from chainsieve.plans.shared_sql import (
    AMOUNT,
    DISTINCT_TRANSACTIONS,
    ISO_FORMAT,
    WATCHLIST_ENTRIES,
    transaction_legs_sql,
    normalize_address_sql,
    epoch_to_timestamp,
)

_ROUTED_REQUESTS = """(
SELECT DISTINCT *,
       CASE WHEN "transaction" IS NULL THEN 'missing field: transaction' WHEN space IS NULL THEN 'missing field: space'
            WHEN with_user IS NULL THEN 'missing field: with_user' END AS error,
       CASE WHEN error IS NULL THEN if(space IN ('arbitrum', 'fantom', 'polygon'), space, 'ethereum') END AS chain,
       CASE WHEN error IS NULL THEN if("transaction" = 'recive', 'in', 'out') END AS direction
FROM screening_requests)"""


def _warning_message_sql(address: str, chain: str) -> str:
    return f"""if(direction = 'in',
        'Warning: flagged address ' || {address} || ' sent you a transaction on ' || {chain} || '.',
        'Warning: you are sending to flagged address ' || {address} || ' on ' || {chain} || '.')"""


def is_listed(chain: str, address: str, entries: str = WATCHLIST_ENTRIES) -> str:
    """Return a SQL predicate for whether an address is on a chain's watchlist. Columns must be table-qualified."""
    return f"EXISTS (SELECT 1 FROM {entries} w WHERE w.chain = {chain} AND w.user_address = {address})"


def evaluated_requests_sql(entries: str = WATCHLIST_ENTRIES) -> str:
    """Return a subquery that evaluates the deduplicated requests against the given watchlist entries."""
    return f"""(
        SELECT *, CASE WHEN is_risky THEN {_warning_message_sql("with_user", "space")} END AS message
        FROM (SELECT *, {is_listed("r.chain", "r.with_user", entries)} AS is_risky FROM {_ROUTED_REQUESTS} r))"""


VERDICT_COLUMNS = "request_id, user_address, chain, direction, is_risky, message, error"

REQUEST_VERDICTS = f"SELECT {VERDICT_COLUMNS} FROM {evaluated_requests_sql()}"

REQUEST_REPLIES = f"""
SELECT request_id,
       CASE direction WHEN 'in' THEN with_user WHEN 'out' THEN user_address END AS from_address,
       CASE direction WHEN 'in' THEN user_address WHEN 'out' THEN with_user END AS to_address,
       CASE WHEN error IS NULL THEN strftime({epoch_to_timestamp("received_at")}, {ISO_FORMAT}) END AS item_timestamp,
       if(error IS NULL,
          json_object('success', true, 'warning', 'Confirm this transaction before continuing.', 'transaction',
                      json_object('from_address', from_address, 'to_address', to_address,
                                  'block_timestamp', received_at, 'item_timestamp', item_timestamp)),
          json_object('error', error))::VARCHAR AS reply
FROM {_ROUTED_REQUESTS}"""

VERDICTS_AS_OF = f"""
SELECT request_id, chain, edition_at,
       EXISTS (SELECT 1 FROM watchlist_editions e WHERE e.chain = d.chain AND e.published_at = d.edition_at
               AND e.user_address = d.with_user AND e.user_address <> '') AS is_risky
FROM (SELECT *, (SELECT max(published_at) FROM watchlist_editions e
                 WHERE e.chain = r.chain AND e.published_at <= r.received_at) AS edition_at
      FROM {_ROUTED_REQUESTS} r WHERE error IS NULL) d"""

TRANSACTION_ALERTS = f"""
SELECT chain, _id, direction, user_address AS recipient, other AS flagged_address, block_timestamp,
       {_warning_message_sql("other", "chain")} AS message,
       'Warning: risky transaction ' || if(direction = 'in', 'from ', 'to ') || other || '.' AS short_message
FROM ({transaction_legs_sql(DISTINCT_TRANSACTIONS)}) t
WHERE user_address IS NOT NULL AND {is_listed("t.chain", "t.other")}"""

DAILY_DIGESTS = f"""
SELECT chain, recipient, alert_date, count(*) FILTER (direction = 'in') AS incoming_alerts,
       count(*) FILTER (direction = 'out') AS outgoing_alerts, count(DISTINCT flagged_address) AS flagged_addresses,
       first(flagged_address ORDER BY alerts DESC, flagged_address) AS main_flagged_address
FROM (SELECT *, {epoch_to_timestamp("block_timestamp")}::DATE AS alert_date,
             count(*) OVER (PARTITION BY chain, recipient, alert_date, flagged_address) AS alerts
      FROM ({TRANSACTION_ALERTS}))
GROUP BY ALL"""

TRANSFER_ALERTS = f"""
SELECT transaction_hash, log_index, direction, user_address AS recipient, other AS flagged_address, contract_address,
       symbol, {AMOUNT} / pow(10, decimals) * price AS amount_usd
FROM ({transaction_legs_sql("(SELECT DISTINCT * FROM token_transfers)")}) t
LEFT JOIN (SELECT * FROM tokens QUALIFY _id = min(_id) OVER (PARTITION BY address)) ON address = contract_address
WHERE user_address IS NOT NULL AND {is_listed("'ethereum'", "t.other")}"""

LISTED_LENDING_EVENTS = f"""
SELECT * FROM (
    SELECT DISTINCT _id, block_timestamp, contract_address, event_type, reserve, amount, wallet, user_address,
           {is_listed("'ethereum'", "e.wallet")} AS wallet_listed,
           {is_listed("'ethereum'", "e.user_address")} AS user_listed
    FROM lending_events e)
WHERE wallet_listed OR user_listed"""

DAILY_REPORT = f"""
SELECT {epoch_to_timestamp("received_at")}::DATE AS request_date, chain, count(*) AS requests,
       count(*) FILTER (chain = 'ethereum' AND space <> 'ethereum') AS fallbacks, count(*) FILTER (is_risky) AS hits,
       count(DISTINCT user_address) FILTER (is_risky) AS warned_users,
       count(DISTINCT with_user) FILTER (is_risky) AS flagged_addresses
FROM {evaluated_requests_sql()} GROUP BY ALL"""

NEAR_MISSES = f"""
SELECT request_id, r.chain, with_user, if(bool_or(l.chain = r.chain), 'spelling', 'other_chain') AS reason,
       string_agg(DISTINCT l.chain, ',' ORDER BY l.chain) AS listed_chains
FROM {evaluated_requests_sql()} r JOIN watchlist l ON {normalize_address_sql("l.user_address")} = {normalize_address_sql("with_user")}
WHERE error IS NULL AND NOT is_risky GROUP BY request_id, r.chain, with_user"""
