"""DuckDB SQL equivalents of the graph jobs."""

from chainsieve.plans.screening_sql import is_listed
from chainsieve.plans.shared_sql import AMOUNT, transaction_legs_sql

_GRAPH = f"""
vertices AS MATERIALIZED (
    SELECT *, {is_listed("v.chain", "v.user_address")} AS listed
    FROM (SELECT DISTINCT chain, user_address FROM ({transaction_legs_sql("block_transactions")})
          WHERE user_address NOT IN ('', '0')) v),
links AS (SELECT * FROM block_transactions WHERE from_address NOT IN ('', '0') AND to_address NOT IN ('', '0'))"""

HOPS_FROM_LISTED = f"""
WITH RECURSIVE {_GRAPH},
found(chain, user_address, hops, source_address) USING KEY (chain, user_address) AS (
    SELECT chain, user_address, 0, user_address FROM vertices WHERE listed
    UNION ALL
    SELECT l.chain, l.to_address, min(f.hops) + 1, min(f.source_address)
    FROM found f JOIN links l ON l.chain = f.chain AND l.from_address = f.user_address
    ANTI JOIN recurring.found seen ON seen.chain = l.chain AND seen.user_address = l.to_address
    GROUP BY l.chain, l.to_address)
SELECT * FROM found"""

EARLIEST_FLAGGED_FUNDS = f"""
WITH RECURSIVE {_GRAPH},
payments AS MATERIALIZED (
    SELECT * FROM links WHERE receipt_status = 1 AND block_timestamp IS NOT NULL AND {AMOUNT} > 0),
trails(chain, user_address, ends_at, direct) AS (
    SELECT chain, to_address, block_timestamp, true FROM payments p WHERE {is_listed("p.chain", "p.from_address")}
    UNION
    SELECT p.chain, p.to_address, p.block_timestamp, false
    FROM trails t JOIN payments p ON p.chain = t.chain AND p.from_address = t.user_address
    WHERE p.block_timestamp >= t.ends_at)
SELECT chain, user_address, min(ends_at) AS reached_at, bool_or(direct) AS direct
FROM trails JOIN vertices USING (chain, user_address) WHERE NOT listed GROUP BY chain, user_address"""

CONNECTED_ADDRESSES = f"""
WITH RECURSIVE {_GRAPH},
neighbours AS MATERIALIZED (SELECT DISTINCT chain, user_address, other FROM ({transaction_legs_sql("links")})),
smallest(chain, user_address, member) USING KEY (chain, user_address) AS (
    SELECT chain, user_address, user_address FROM vertices
    UNION ALL
    SELECT n.chain, n.other, min(s.member)
    FROM smallest s JOIN neighbours n ON n.chain = s.chain AND n.user_address = s.user_address
    JOIN recurring.smallest known ON known.chain = n.chain AND known.user_address = n.other
    WHERE s.member < known.member GROUP BY n.chain, n.other)
SELECT chain, user_address, member AS component_address, count(*) OVER component AS component_size,
       count(*) FILTER (listed) OVER component AS listed_members
FROM smallest JOIN vertices USING (chain, user_address) WINDOW component AS (PARTITION BY chain, member)"""

PROPAGATED_RISK = f"""
WITH RECURSIVE {_GRAPH},
shares AS MATERIALIZED (
    SELECT chain, from_address, to_address,
           count(DISTINCT _id) / sum(count(DISTINCT _id)) OVER (PARTITION BY chain, from_address) AS share
    FROM links GROUP BY chain, from_address, to_address),
starts AS MATERIALIZED (
    SELECT *, if(listed, 1 / count(*) FILTER (listed) OVER (PARTITION BY chain), 0) AS restart FROM vertices),
steps(step, chain, user_address, risk) AS (
    SELECT 0, chain, user_address, restart FROM starts
    UNION ALL
    SELECT step + 1, chain, user_address,
           coalesce(inflow, 0) + restart * (1 - coalesce(sum(inflow) OVER (PARTITION BY chain), 0))
    FROM steps JOIN starts USING (chain, user_address)
    LEFT JOIN (SELECT s.chain, to_address AS user_address, sum(0.85 * risk * share) AS inflow
               FROM steps s JOIN shares e ON e.chain = s.chain AND e.from_address = s.user_address GROUP BY 1, 2)
         USING (chain, user_address)
    WHERE step < 20)
SELECT chain, user_address, risk FROM steps WHERE step = 20"""

ADDRESS_TRIANGLES = f"""
WITH {_GRAPH},
paid AS (SELECT DISTINCT chain, from_address AS a, to_address AS b FROM links WHERE from_address != to_address),
near AS (
    SELECT chain, a, b, bool_or(pays) AS pays
    FROM (SELECT *, true AS pays FROM paid UNION ALL SELECT chain, b, a, false FROM paid) GROUP BY ALL),
closed AS (
    SELECT x.chain, x.a, least(y.a, y.b), greatest(y.a, y.b), bool_or(x.pays AND y.pays AND z.pays) AS is_circular
    FROM near x JOIN near y ON y.chain = x.chain AND y.a = x.b
    JOIN near z ON z.chain = x.chain AND z.a = y.b AND z.b = x.a GROUP BY ALL)
SELECT chain, user_address,
       (SELECT count(*) FROM near n WHERE n.chain = v.chain AND a = user_address) AS neighbours,
       count(a) AS triangles, count(*) FILTER (is_circular) AS circular_triangles,
       if(triangles = 0, 0, 2 * triangles / (SELECT count(*) * (count(*) - 1) FROM near n
                                             WHERE n.chain = v.chain AND n.a = user_address)) AS clustering
FROM vertices v LEFT JOIN (SELECT *, a AS user_address FROM closed) USING (chain, user_address)
GROUP BY chain, user_address"""
