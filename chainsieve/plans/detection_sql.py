"""DuckDB reference queries for the detection jobs that use no random sampling."""

from itertools import combinations

from chainsieve.plans.features_sql import build_non_null_features_sql
from chainsieve.schemas import FEATURES

_Z_SCORES = ", ".join(
    f"if(min({name}) OVER w = max({name}) OVER w, 0, ({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w)"
    for name in FEATURES
)

# One row per chain and address, with the raw features in list x and their z-scores in list z.
POINTS = f"""
SELECT chain, user_address, [{", ".join(FEATURES)}]::DOUBLE[] AS x, [{_Z_SCORES}]::DOUBLE[] AS z
FROM ({build_non_null_features_sql("block_transactions")}) WINDOW w AS (PARTITION BY chain)"""

STANDARDIZED_FEATURES = f"""
SELECT chain, user_address, {", ".join(f"z[{index}] AS {name}" for index, name in enumerate(FEATURES, 1))}
FROM ({POINTS})"""

FEATURE_CORRELATIONS = f"""
SELECT chain, {list(FEATURES)}[a] AS feature_a, {list(FEATURES)}[b] AS feature_b,
       CASE WHEN min(x[a]) < max(x[a]) AND min(x[b]) < max(x[b]) THEN corr(z[a], z[b]) END AS correlation
FROM ({POINTS}), (VALUES {", ".join(map(str, combinations(range(1, len(FEATURES) + 1), 2)))}) pairs(a, b)
GROUP BY chain, a, b"""

LOCAL_OUTLIER_FACTORS = f"""
WITH points AS MATERIALIZED ({POINTS}),
near AS MATERIALIZED (
    SELECT p.chain, p.user_address, q.user_address AS neighbour, round(list_distance(p.z, q.z), 9) AS distance
    FROM points p JOIN points q ON p.chain = q.chain AND p.user_address <> q.user_address
    QUALIFY row_number() OVER (PARTITION BY p.chain, p.user_address ORDER BY distance, neighbour) <= 100),
radii AS (SELECT chain, user_address AS neighbour, max(distance) AS radius FROM near GROUP BY 1, 2),
densities AS (
    SELECT chain, user_address, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density
    FROM near JOIN radii USING (chain, neighbour) GROUP BY ALL),
around AS (
    SELECT n.chain, n.user_address, avg(density) AS density_around
    FROM near n JOIN densities d ON d.chain = n.chain AND d.user_address = n.neighbour GROUP BY ALL)
SELECT chain, user_address, coalesce(density_around / density, 1) AS lof,
       if(lof > 1.000001 * quantile_cont(lof, 0.99) OVER (PARTITION BY chain), -1, 1) AS label
FROM points LEFT JOIN densities USING (chain, user_address) LEFT JOIN around USING (chain, user_address)"""

_PERIODS = build_non_null_features_sql(
    "(SELECT *, block_timestamp >= 1698019200 AS is_later FROM block_transactions WHERE is_later IS NOT NULL)",
    "chain, is_later",
)

FEATURE_DRIFT = f"""
WITH periods AS MATERIALIZED ({_PERIODS}),
sizes AS (
    SELECT chain, count(*) FILTER (NOT is_later) AS earlier_addresses, count(*) FILTER (is_later) AS later_addresses
    FROM periods GROUP BY chain),
bins AS (
    SELECT chain, feature, count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later
    FROM (SELECT chain, is_later, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x
          FROM periods)
    GROUP BY chain, feature, sign(x), round(log2(abs(nullif(x, 0)))))
SELECT chain, feature, earlier_addresses, later_addresses,
       sum(abs(earlier / nullif(earlier_addresses, 0) - later / nullif(later_addresses, 0))) / 2 AS drift
FROM bins JOIN sizes USING (chain) GROUP BY ALL"""
