"""Vertices and edges of the per-chain payment graph, and the joins used by iterative graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.addresses import is_account
from chainsieve.operators.joins import SALT, HotKeys, lookup_join, assign_ordered_ids
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.transactions import PARTY_COLUMNS, get_distinct_addresses
from chainsieve.sources.scratch import Measured


@dataclass(frozen=True)
class Vertices:
    """A materialized vertex table with columns ``chain``, ``user_address``, ``is_listed`` and ``id``.

    Iterative algorithms shuffle these integer IDs instead of addresses. IDs are unique across chains, and within a
    chain they increase with the address in byte order.
    """

    table: Measured

    @classmethod
    def of(
        cls, transactions: DataFrame, watchlist: Watchlist | None = None
    ) -> "Vertices":
        """Build vertices from all sender and receiver accounts. Without a watchlist, ``is_listed`` is always false."""
        accounts = get_distinct_addresses(transactions, "chain").where(
            is_account(F.col("user_address"))
        )
        unlisted = accounts.withColumn("is_listed", F.lit(False))
        with_flags = (
            watchlist.mark(accounts, {"is_listed": "user_address"})
            if watchlist
            else unlisted
        )
        return cls(assign_ordered_ids(with_flags, "chain", "user_address"))

    @property
    def df(self) -> DataFrame:
        """The vertex table as a DataFrame."""
        return self.table.df

    def edges(self, transactions: DataFrame, *columns: str) -> DataFrame:
        """Return one edge per transaction between vertices, with endpoint IDs, watchlist flags and ``columns``."""
        edges_df = transactions.select("chain", *PARTY_COLUMNS, *columns)
        for party, endpoint in zip(PARTY_COLUMNS, ("source", "target")):
            aliases = {
                "user_address": party,
                "id": endpoint,
                "is_listed": f"{endpoint}_listed",
            }
            id_lookup = self.table.select(
                "chain", *(F.col(old).alias(new) for old, new in aliases.items())
            )
            edges_df = lookup_join(
                edges_df, id_lookup, ["chain", party], like=transactions
            )
        return edges_df.drop("chain", *PARTY_COLUMNS)

    def name(self, df: DataFrame, id_column: str, address_column: str) -> DataFrame:
        """Look up the address for the vertex ID in ``id_column`` and add it as ``address_column``."""
        address_lookup = self.table.select(
            F.col("id").alias(id_column), F.col("user_address").alias(address_column)
        )
        return lookup_join(df, address_lookup, [id_column])


class OutEdges:
    """Edges prepared for repeated joins on ``source``: broadcast if small, otherwise with hot keys salted."""

    def __init__(self, edges: Measured):
        self._edges = edges
        self._hot = None if edges.is_small else HotKeys(edges, ["source"])

    def follow(self, vertices: DataFrame) -> DataFrame:
        """Join each vertex to its outgoing edges. ``vertices`` must have one row per ``id``."""
        sources = vertices.withColumnRenamed("id", "source")
        if not self._hot:
            return sources.join(self._edges.joinable, "source")
        return self._hot.replicate(sources).join(
            self._hot.spread(self._edges.df), ["source", SALT]
        )
