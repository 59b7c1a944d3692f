"""Watchlist membership lookups for addresses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import Measured, materialize


def get_distinct_entries(watchlist: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the distinct ``chain``, ``user_address`` and ``extra_keys`` rows, excluding null and empty addresses."""
    return (
        watchlist.where(F.col("user_address") != "")
        .select("chain", "user_address", *extra_keys)
        .distinct()
    )


class Watchlist:
    """A reusable snapshot of every chain's watchlist for exact, case-sensitive lookups.

    Entries are materialized on construction, so later watchlist updates do not affect the snapshot. Watchlists too
    large to broadcast use a salted join. Hot keys are estimated from the rows being looked up, or from ``lookup_keys``
    if given: a cheap-to-compute, two-column DataFrame of the chains and addresses that will be queried.
    """

    def __init__(self, rows: DataFrame, lookup_keys: DataFrame | None = None):
        self._entries = materialize(get_distinct_entries(rows))
        self._traffic = lookup_keys

    def _join(
        self, df: DataFrame, address_column: str, how: str, *columns: Column
    ) -> DataFrame:
        entries = self._entries.select(
            "chain", F.col("user_address").alias(address_column), *columns
        )
        lookup_keys = (
            None
            if self._traffic is None
            else self._traffic.toDF("chain", address_column)
        )
        return lookup_join(df, entries, ["chain", address_column], how, lookup_keys)

    def keep(self, df: DataFrame, address_column: str) -> DataFrame:
        """Filter to rows whose ``address_column`` value is on the watchlist for their ``chain``."""
        return self._join(df, address_column, "left_semi")

    def mark(self, df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
        """Add a boolean for each flag name and address column: whether the address is listed on the row's ``chain``."""
        for flag, address_column in flags.items():
            df = self._join(
                df, address_column, "left", F.lit(True).alias(flag)
            ).withColumn(flag, F.col(flag).isNotNull())
        return df

    def chains_by(self, key: Column | str) -> Measured:
        """Group entries by an expression over ``user_address`` and collect the sorted ``chains`` listing each value."""
        return materialize(
            self._entries.df.groupBy(key).agg(
                F.sort_array(F.collect_set("chain")).alias("chains")
            )
        )
