"""Profile listed addresses, find exposed and similar addresses, and track watchlist changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.numbers import sum_or_zero
from chainsieve.operators.copies import first_per_key
from chainsieve.operators.detection.neighbours import nearest_neighbours
from chainsieve.operators.detection.scaling import feature_name
from chainsieve.operators.enrichment import chain_id
from chainsieve.operators.joins import lookup_join, assign_ordered_ids
from chainsieve.operators.screening.membership import Watchlist, get_distinct_entries
from chainsieve.operators.transactions import (
    PARTY_COLUMNS,
    amount,
    is_first_leg,
    explode_legs,
    succeeded,
    deduplicate_transactions,
)
from chainsieve.sources.scratch import measure, materialize


def compute_direct_exposure(transactions: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Aggregate each unlisted address's successful transactions with listed addresses, and their share of its total."""
    successful = deduplicate_transactions(
        transactions.where(succeeded()), *PARTY_COLUMNS, amount()
    )
    legs = explode_legs(successful, "chain", "amount").where(
        F.col("user_address").isNotNull() & is_first_leg()
    )
    with_flags = watchlist.mark(
        legs, {"is_listed": "user_address", "is_exposed": "counterparty"}
    )
    is_exposed = F.col("is_exposed")
    direction_aggs = []
    for direction in ("in", "out"):
        is_exposed_in_direction = is_exposed & (F.col("direction") == direction)
        direction_aggs += [
            F.count_if(is_exposed_in_direction).alias(f"{direction}_count"),
            sum_or_zero(F.when(is_exposed_in_direction, F.col("amount"))).alias(
                f"{direction}_amount"
            ),
        ]
    exposure = (
        with_flags.where("NOT is_listed")
        .groupBy("chain", "user_address")
        .agg(
            F.count_distinct(F.when(is_exposed, F.col("counterparty"))).alias(
                "listed_counterparties"
            ),
            *direction_aggs,
            (F.count_if(is_exposed) / F.count("*")).alias("exposed_share"),
        )
    )
    return exposure.where("listed_counterparties > 0")


def find_cross_chain_gaps(transactions: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return addresses that are listed on one chain but transact on another where they are not listed."""
    listings = watchlist.chains_by("user_address")
    legs = explode_legs(transactions, "chain", "_id", "block_timestamp")
    listed_elsewhere = lookup_join(legs, listings, ["user_address"]).where(
        ~F.array_contains("chains", F.col("chain"))
    )
    return listed_elsewhere.groupBy(
        "chain", "user_address", F.array_join("chains", ",").alias("listed_chains")
    ).agg(
        F.count_distinct("_id").alias("tx_count"),
        F.max("block_timestamp").alias("last_seen"),
    )


def build_listed_profiles(
    watchlist: DataFrame,
    wallets: DataFrame,
    multichain_wallets: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Enrich each watchlist entry with its wallet balances and contract name, where available."""
    addresses = get_distinct_entries(watchlist).withColumnRenamed(
        "user_address", "address"
    )
    entries = materialize(addresses.withColumn("chain_id", chain_id()))

    def get_details(documents: DataFrame, keys: list[str], *columns: str) -> DataFrame:
        matched = lookup_join(
            documents.selectExpr("_id", *keys, *columns),
            entries.select(*keys),
            keys,
            "left_semi",
        )
        return first_per_key(matched, keys, "_id").drop("_id")

    chain_keys = ["chain_id", "address"]
    multichain_keys = ["address"]
    balance_columns = ["balance_in_usd", "deposit_in_usd", "borrow_in_usd"]
    return (
        entries.df.join(
            get_details(wallets, chain_keys, *balance_columns), chain_keys, "left"
        )
        .join(
            get_details(
                contracts, chain_keys, "true AS is_contract", "name AS contract_name"
            ),
            chain_keys,
            "left",
        )
        .join(
            get_details(
                multichain_wallets,
                multichain_keys,
                "balance_in_usd AS multichain_balance_in_usd",
            ),
            multichain_keys,
            "left",
        )
        .selectExpr(
            "chain",
            "address AS user_address",
            *balance_columns,
            "multichain_balance_in_usd",
            "is_contract IS NOT NULL AS is_contract",
            "contract_name",
        )
    )


def rank_extreme_features(z_scores: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each address's ``top_n`` features by absolute z-score (six decimals), breaking ties by column order."""
    feature_structs = "transform(vector, (z, i) -> struct(-round(abs(z), 6) AS rank_key, i, unscaled[i] AS value, z))"
    ranked = z_scores.selectExpr(
        "chain",
        "user_address",
        f"posexplode(slice(sort_array({feature_structs}), 1, {top_n})) AS (position, part)",
    )
    return ranked.select(
        "chain",
        "user_address",
        (F.col("position") + 1).alias("feature_rank"),
        feature_name("part.i").alias("feature"),
        F.col("part.value").alias("feature_value"),
        F.col("part.z").alias("z_score"),
    )


def find_nearest_unlisted(
    z_scores: DataFrame, watchlist: Watchlist, k: int = 10
) -> DataFrame:
    """Find the exact ``k`` nearest unlisted neighbours of each listed address on the same chain."""
    with_flags = watchlist.mark(
        z_scores.select("chain", "user_address", "vector"),
        {"is_listed": "user_address"},
    )
    points = assign_ordered_ids(with_flags, "chain", "user_address")
    neighbours = nearest_neighbours(
        points,
        "chain",
        k,
        is_query=F.col("is_listed"),
        is_candidate=~F.col("is_listed"),
    )
    sorted_neighbours = F.sort_array(F.arrays_zip("distances", "neighbours"))
    ranked = materialize(neighbours).df.select(
        "id", F.posexplode(sorted_neighbours).alias("position", "pair")
    )
    pairs = ranked.selectExpr(
        "id",
        "pair.neighbours AS neighbour",
        "position + 1 AS neighbour_rank",
        "pair.distances AS distance",
    )
    address_lookup = measure(
        points.df.selectExpr("id AS neighbour", "user_address AS lookalike_address")
    )
    with_addresses = lookup_join(pairs, address_lookup, ["neighbour"]).join(
        points.df.where("is_listed"), "id"
    )
    return with_addresses.select(
        "chain", "user_address", "neighbour_rank", "lookalike_address", "distance"
    )


def diff_watchlists(
    old_watchlist: DataFrame, new_watchlist: DataFrame, rescored_chains: DataFrame
) -> DataFrame:
    """Label every entry of either watchlist with an ``outcome``. Chains not rescored keep their old entries."""
    old_entries = get_distinct_entries(old_watchlist).withColumn(
        "was_listed", F.lit(True)
    )
    new_entries = get_distinct_entries(new_watchlist).withColumn(
        "is_detected", F.lit(True)
    )
    rescored = measure(
        rescored_chains.select("chain", F.lit(True).alias("is_rescored"))
    )
    entries = lookup_join(
        old_entries.join(new_entries, ["chain", "user_address"], "full"),
        rescored,
        ["chain"],
        "left",
    )
    outcome = (
        F.when(~F.col("was_listed"), "added")
        .when(F.col("is_rescored") & ~F.col("is_detected"), "removed")
        .otherwise("kept")
    )
    return entries.fillna(False).select(
        "chain", "user_address", "was_listed", outcome.alias("outcome")
    )


def update_listing_periods(open_periods: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the listing periods opened, extended or closed by new watchlist editions.

    ``open_periods`` are those still open at their chain's last processed edition, and ``editions`` must all be newer.
    Uses gaps-and-islands grouping, treating the open periods as edition 0: within a run of consecutive editions, the
    edition number minus the address's row number is constant.
    """
    chain_window = Window.partitionBy("chain").orderBy("published_at")
    publish_times = editions.selectExpr(
        "chain", "explode(array(NULL, published_at)) AS published_at"
    ).distinct()
    sequence_columns = {
        "number": F.row_number().over(chain_window) - 1,
        "next_at": F.lead("published_at").over(chain_window),
    }
    edition_index = materialize(publish_times.withColumns(sequence_columns))

    open_entries = lookup_join(
        open_periods, edition_index.where("number = 0"), ["chain"]
    ).drop("listed_until")
    new_entries = lookup_join(
        get_distinct_entries(editions, "published_at"),
        edition_index,
        ["chain", "published_at"],
    )
    entries = open_entries.unionByName(
        new_entries.withColumns(
            {"listed_from": F.col("published_at"), "editions": F.lit(1)}
        )
    )
    island_id = F.col("number") - F.row_number().over(
        Window.partitionBy("chain", "user_address").orderBy("number")
    )
    return (
        entries.withColumn("run", island_id)
        .groupBy("chain", "user_address", "run")
        .agg(
            F.min("listed_from").alias("listed_from"),
            F.max_by("next_at", "number").alias("listed_until"),
            F.sum("editions").cast("int").alias("editions"),
        )
        .drop("run")
    )
