"""Graph jobs that trace payments downstream from watchlisted addresses."""

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators.graph.components import find_address_components
from chainsieve.operators.graph.reach import (
    find_earliest_flagged_funds,
    compute_hops_from_listed,
)
from chainsieve.operators.graph.risk import DAMPING_FACTOR, STEPS, propagate_risk
from chainsieve.operators.graph.triangles import count_triangles
from chainsieve.plans.screening import load_transactions_and_watchlist
from chainsieve.sources.tables import read_table


def watchlist_hops(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Compute each address's hop count from the nearest upstream watchlisted address."""
    return compute_hops_from_listed(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir)
    )


def trace_flagged_funds(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Find the earliest time at which funds from a watchlisted address could have reached every other address."""
    return find_earliest_flagged_funds(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir)
    )


def address_components(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Find each chain's connected components to reveal isolated groups and those with watchlisted addresses."""
    return find_address_components(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir)
    )


def risk_propagation(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str | None = None,
    steps: int = STEPS,
    passed_on: float = DAMPING_FACTOR,
) -> DataFrame:
    """Propagate risk from watchlisted addresses along payment edges to assign every address a risk score."""
    return propagate_risk(
        *load_transactions_and_watchlist(spark, data_dir, lists_dir), steps, passed_on
    )


def address_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local clustering among each address's counterparties, and count payment cycles of length three."""
    return count_triangles(read_table(spark, data_dir, "block_transactions"))


JOBS = [
    watchlist_hops,
    trace_flagged_funds,
    address_components,
    risk_propagation,
    address_triangles,
]
