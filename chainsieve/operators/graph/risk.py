"""Risk scoring using personalized PageRank with restarts at the watchlisted addresses.

Risk that returns to the watchlisted addresses is held in one virtual vertex per chain, the restart pool, whose edges
are the average of theirs. Each step then needs only one join and one sum, with no global total to compute and broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph.vertices import OutEdges, Vertices
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.sources.scratch import materialize

STEPS = 20
DAMPING_FACTOR = 0.85
CHECKPOINT_INTERVAL = 5


def _build_transition_weights(
    edges: DataFrame, vertices: DataFrame, damping_factor: float
) -> DataFrame:
    """Compute the ``share`` of risk that each ``source`` (vertex or restart pool) sends to each ``target`` per step."""
    weights = materialize(
        edges.groupBy("source", "target").agg(F.count_distinct("_id").alias("weight"))
    ).df
    totals = weights.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = materialize(
        vertices.selectExpr("id AS source", "pool", "restart").join(
            totals, "source", "left"
        )
    )
    edge_transitions = lookup_join(weights, sources, ["source"]).withColumn(
        "share", damping_factor * F.col("weight") / F.col("total")
    )
    restart_transitions = sources.df.withColumns(
        {
            "target": F.col("pool"),
            "share": F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping_factor),
        }
    )
    vertex_transitions = edge_transitions.drop("weight").unionByName(
        restart_transitions
    )
    pool_transitions = (
        vertex_transitions.where("restart > 0")
        .groupBy("pool", "target")
        .agg(F.expr("sum(restart * share)"))
    )
    return vertex_transitions.select("source", "target", "share").union(
        pool_transitions
    )


def propagate_risk(
    transactions: DataFrame,
    watchlist: Watchlist,
    steps: int = STEPS,
    damping_factor: float = DAMPING_FACTOR,
) -> DataFrame:
    """Compute each address's ``risk`` after ``steps`` steps. Scores sum to 1 on each chain with watchlisted addresses.

    Risk starts evenly distributed over the watchlisted addresses. In each step, an address sends the fraction
    ``damping_factor`` to its receivers, weighted by transaction count. The remainder, or all of it if the address
    has no out-edges, returns to the watchlisted addresses.
    """
    vertices = Vertices.of(transactions, watchlist)
    listed_by_chain = vertices.df.where("is_listed").groupBy("chain")
    # Restart pools use negative ids to avoid collisions with vertex ids.
    restart_pools = materialize(
        listed_by_chain.agg(
            F.expr("-1 - min(id) AS pool"), F.expr("count(*) AS listed")
        )
    )
    restart_weight = F.expr("if(is_listed, 1 / listed, 0)")
    vertices_with_pool = lookup_join(vertices.df, restart_pools, ["chain"]).withColumn(
        "restart", restart_weight
    )
    transitions = OutEdges(
        materialize(
            _build_transition_weights(
                vertices.edges(transactions, "_id"), vertices_with_pool, damping_factor
            )
        )
    )

    scores = restart_pools.df.selectExpr("pool AS id", "1D AS risk")
    for step in range(1, steps + 1):
        scores = (
            transitions.follow(scores)
            .groupBy(F.col("target").alias("id"))
            .agg(F.expr("sum(risk * share) AS risk"))
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == steps:
            scores = materialize(scores).df

    pool_scores = materialize(
        restart_pools.df.join(
            scores.where("id < 0").selectExpr("id AS pool", "risk AS parked"), "pool"
        )
    )
    scored_vertices = lookup_join(
        vertices.df.join(scores, "id", "left"), pool_scores, ["chain"], "left"
    )
    risk = F.coalesce("risk", F.lit(0.0)) + F.coalesce(
        F.col("parked") * restart_weight, F.lit(0.0)
    )
    return scored_vertices.select("chain", "user_address", risk.alias("risk"))
