"""Triangle counting on the transaction graph.

Each edge is oriented from its lower-degree to its higher-degree endpoint (Suri and Vassilvitskii, 2011). With m edges,
a vertex then has at most sqrt(2 m) out-edges and a hub has very few, which avoids enumerating its neighbour pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph.vertices import Vertices
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import Measured, materialize


def _build_adjacency(edges: DataFrame) -> Measured:
    """Return one row per vertex ``id`` and neighbour ``other``, with their payment directions in ``ways``."""
    symmetric_edges = edges.where("source != target").selectExpr(
        "stack(2, source, target, true, target, source, false) AS (id, other, pays)"
    )
    directions = F.expr("struct(max(pays) AS pays, max(NOT pays) AS is_paid) AS ways")
    return materialize(symmetric_edges.groupBy("id", "other").agg(directions))


def _enumerate_triangles(adjacency: Measured, degrees: Measured) -> DataFrame:
    """Return one row per triangle, with its vertices (``corners``) and whether its payments form a directed cycle."""
    neighbour_degrees = degrees.select(
        F.col("id").alias("other"), F.col("neighbours").alias("their_neighbours")
    )
    with_degrees = lookup_join(
        lookup_join(adjacency.df, degrees, ["id"], like=adjacency),
        neighbour_degrees,
        ["other"],
        like=adjacency,
    )
    oriented_edges = materialize(
        with_degrees.where("(neighbours, id) < (their_neighbours, other)").select(
            adjacency.df.columns
        )
    )
    source_lists = materialize(
        oriented_edges.df.groupBy("id").agg(
            F.collect_list(F.struct("other", "ways")).alias("own")
        )
    )
    target_lists = source_lists.select(
        F.col("id").alias("other"), F.col("own").alias("theirs")
    )
    with_adjacency_lists = lookup_join(
        lookup_join(oriented_edges.df, source_lists, ["id"], like=oriented_edges),
        target_lists,
        ["other"],
        like=oriented_edges,
    )

    def common_neighbours_sql(source_direction: str, target_direction: str) -> str:
        source_edges = f"filter(own, e -> e.ways.{source_direction})"
        target_edges = f"filter(theirs, e -> e.ways.{target_direction})"
        return f"array_intersect({source_edges}.other, {target_edges}.other)"

    forward_cycle_sql = common_neighbours_sql("is_paid", "pays")
    reverse_cycle_sql = common_neighbours_sql("pays", "is_paid")
    with_common_neighbours = with_adjacency_lists.selectExpr(
        "id",
        "other",
        "array_intersect(own.other, theirs.other) AS thirds",
        f"array_union(if(ways.pays, {forward_cycle_sql}, array()), if(ways.is_paid, {reverse_cycle_sql}, array())) AS circling",
    )
    return with_common_neighbours.withColumn("third", F.explode("thirds")).selectExpr(
        "array(id, other, third) AS corners",
        "array_contains(circling, third) AS is_circular",
    )


def count_triangles(transactions: DataFrame) -> DataFrame:
    """Compute each address's ``neighbours``, ``triangles``, ``circular_triangles`` and ``clustering`` coefficient."""
    vertices = Vertices.of(transactions)
    adjacency = _build_adjacency(vertices.edges(transactions))
    degrees = materialize(
        adjacency.df.groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    triangle_vertices = _enumerate_triangles(adjacency, degrees).select(
        F.explode("corners").alias("id"), "is_circular"
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("triangles"),
        F.count_if("is_circular").alias("circular_triangles"),
    )
    vertex_stats = (
        vertices.df.join(degrees.joinable, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0)
    )
    clustering_sql = "coalesce(try_divide(2 * triangles, double(neighbours) * (neighbours - 1)), 0) AS clustering"
    return vertex_stats.selectExpr(
        "chain",
        "user_address",
        "neighbours",
        "triangles",
        "circular_triangles",
        clustering_sql,
    )
