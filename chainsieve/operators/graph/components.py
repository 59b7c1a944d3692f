"""Connected components by local contraction (after Łącki, Mirrokni and Włodarczyk, 2018).

In each pass, every vertex selects its min-hash neighbour and merges into either that vertex or that vertex's own
min-hash neighbour. This removes at least a quarter of the vertices on average, regardless of topology, and contracts
a hub and all its spokes at once. The number of passes is therefore logarithmic in the graph size. Contraction stops
once the measured count of remaining edges is within the per-task row limit.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph.vertices import Vertices
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.session import get_max_task_rows
from chainsieve.sources.scratch import Measured, short_lived_tables, materialize


class DisjointSets:
    """Union-find over the vertices processed by a single task."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, vertex: int) -> int:
        """Return the root of the vertex's set, which is its smallest member."""
        parents = self.parents
        while (parent := parents.setdefault(vertex, vertex)) != vertex:
            parents[vertex] = parents[parent]
            vertex = parents[parent]
        return vertex

    def join(self, first: int, second: int) -> None:
        """Merge the sets of two vertices."""
        smaller_root, larger_root = sorted((self.find(first), self.find(second)))
        self.parents[larger_root] = smaller_root


def _merges(edges: DataFrame, seed: int) -> Measured:
    """Map each ``id`` that has an edge to its contraction target, ``merged_into``."""
    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (id, neighbour)"
    )
    min_neighbours = materialize(
        neighbours.groupBy("id").agg(
            F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS pick")
        )
    )
    second_hops = min_neighbours.select(
        F.col("id").alias("pick"), F.col("pick").alias("next")
    )
    merge_target_sql = f"if(xxhash64({seed}, pick) < xxhash64({seed}, next), pick, next) AS merged_into"
    return materialize(
        lookup_join(min_neighbours.df, second_hops, ["pick"]).selectExpr(
            "id", merge_target_sql
        )
    )


def _apply_merges(rows: DataFrame, merges: Measured, *columns: str) -> DataFrame:
    """Replace the vertex ids in the given columns with their merge targets."""
    merged = rows
    for column in columns:
        mapping = merges.select(
            F.col("id").alias(column), F.col("merged_into").alias("new")
        )
        joined = lookup_join(merged, mapping, [column], "left", like=rows)
        merged = joined.withColumn(column, F.coalesce("new", column)).drop("new")
    return merged


def _simplify_edges(edges: DataFrame) -> Measured:
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(canonical_edges.where("source != target").distinct())


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    disjoint_sets = DisjointSets()
    for batch in batches:
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            disjoint_sets.join(source, target)
    if ids := list(disjoint_sets.parents):
        yield pa.record_batch(
            {"id": ids, "merged_into": [disjoint_sets.find(vertex) for vertex in ids]}
        )


class ConnectedComponents:
    """The connected components of a graph, given as edges between the long ids ``source`` and ``target``."""

    def __init__(self, edges: DataFrame):
        with short_lived_tables(edges.sparkSession) as persist_result:
            remaining_edges, merges_by_pass = _simplify_edges(edges), []
            while remaining_edges.rows > get_max_task_rows(edges.sparkSession):
                merges_by_pass.append(
                    _merges(remaining_edges.df, seed=len(merges_by_pass))
                )
                remaining_edges = _simplify_edges(
                    _apply_merges(
                        remaining_edges.df, merges_by_pass[-1], "source", "target"
                    )
                )
            composed_merges = persist_result(
                remaining_edges.df.coalesce(1).mapInArrow(
                    _union_find_partition, "id long, merged_into long"
                )
            )
            # Compose the merges in reverse pass order to keep all but the final joins small.
            for merges in reversed(merges_by_pass):
                composed_merges = replace(
                    merges, df=_apply_merges(merges.df, composed_merges, "merged_into")
                )
            self._merges = (
                persist_result(composed_merges.df)
                if merges_by_pass
                else composed_merges
            )

    def relabel(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace each vertex id in ``column`` with its component's representative."""
        return _apply_merges(rows, self._merges, column)


def find_address_components(transactions: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each address with its component's smallest address, size and number of watchlisted members."""
    vertices = Vertices.of(transactions, watchlist)
    members = vertices.df.withColumn("component", F.col("id")).drop("id")
    members = ConnectedComponents(vertices.edges(transactions)).relabel(
        members, "component"
    )
    component_stats = members.groupBy("component").agg(
        F.min("user_address").alias("component_address"),
        F.count("*").alias("component_size"),
        F.count_if("is_listed").alias("listed_members"),
    )
    return lookup_join(
        members.drop("is_listed"), materialize(component_stats), ["component"]
    ).drop("component")
