"""Shortest hop counts and earliest arrival times along payments from watchlisted addresses, with no depth limit.

Both problems find each vertex's minimum label over all paths from a watchlisted vertex. `_propagate_min_labels`
propagates improved labels along the edges until convergence. Between passes it prunes edges that can no longer
improve a label and shortcuts relay vertices, so a relay path of n hops takes about log n passes, even if it has
parallel or bidirectional edges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph.vertices import OutEdges, Vertices
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.transactions import amount, succeeded
from chainsieve.sources.scratch import Measured, run_iterations, materialize

HOPS_PER_PASS = 4

# Vertices with a higher in-degree are never shortcut, which bounds the predecessor lists. Results are unaffected.
MAX_PREDECESSOR_EDGES = 1000


@dataclass(frozen=True)
class _PathSpec:
    """Path semantics, as SQL over a vertex's ``label``, an edge's columns and its predecessor edge (``feeder``)."""

    columns: Sequence[str]
    # Whether a label can traverse an edge, and the resulting label at the target.
    can_follow: str
    arrival: str
    # Whether an edge can still improve its target's label, once all paths of {hops} edges have been explored.
    can_improve: str
    # Whether an edge can follow its predecessor, and the columns of the shortcut edge that combines them.
    can_join: str
    joined: Sequence[str]
    # Among usable parallel predecessor edges, the one with the lowest cost dominates the others.
    feeder_cost: str


_FEWEST_HOPS = _PathSpec(
    columns=["length"],
    can_follow="true",
    arrival="struct(label.hops + length AS hops, label.origin AS origin)",
    can_improve="label.hops > {hops}",
    can_join="true",
    joined=["feeder.length + length"],
    feeder_cost="feeder.length",
)

_EARLIEST_ARRIVAL = _PathSpec(
    columns=["leaves_at", "arrives_at"],
    can_follow="label <= leaves_at",
    arrival="arrives_at",
    can_improve="arrives_at < label",
    can_join="feeder.arrives_at <= leaves_at",
    joined=["feeder.leaves_at", "arrives_at"],
    feeder_cost="-cast(feeder.leaves_at AS decimal(20))",
)


def _push(labels: DataFrame, edges: Measured, path_spec: _PathSpec) -> DataFrame:
    """Propagate the frontier (``is_fresh``) for `HOPS_PER_PASS` hops; improved labels form the next frontier."""
    out_edges = OutEdges(edges)
    frontier = labels.where("is_fresh")
    candidates = [labels.selectExpr("id", "label", "false AS is_fresh")]
    for _ in range(HOPS_PER_PASS):
        traversed_edges = out_edges.follow(frontier).where(path_spec.can_follow)
        messages = traversed_edges.selectExpr(
            "target AS id", f"{path_spec.arrival} AS label"
        )
        frontier = messages.dropna().groupBy("id").agg(F.min("label").alias("label"))
        candidates.append(frontier.withColumn("is_fresh", F.lit(True)))
    min_labels = (
        reduce(DataFrame.union, candidates)
        .groupBy("id")
        .agg(F.expr("min(struct(label, is_fresh)) AS best"))
    )
    return min_labels.select("id", "best.*")


def _prune_and_shortcut_edges(
    edges: Measured, labels: Measured, path_spec: _PathSpec, hops: int
) -> DataFrame:
    """Keep the edges that can still improve a label, moving the source of a relay's out-edges one step upstream.

    A vertex outside the frontier has already propagated its label, so it matters only for labels that may still
    arrive on its in-edges. Without in-edges, its out-edges are pruned. If all its in-edges come from one vertex, it
    is a relay and its out-edges can start at that vertex instead. In-edges from an edge's own target are ignored,
    as a cycle cannot improve a label.
    """
    target_labels = labels.select(F.col("id").alias("target"), "label")
    can_improve = f"label IS NULL OR {path_spec.can_improve.format(hops=hops)}"
    active_edges = materialize(
        lookup_join(edges.df, target_labels, ["target"], "left", like=edges)
        .where(can_improve)
        .drop("label")
    )

    # Out-edges of frontier and high in-degree vertices stay unchanged, indicated by a null predecessor list.
    edge_columns = ["source", *path_spec.columns]
    high_degree_vertices = (
        active_edges.df.groupBy("target")
        .count()
        .where(F.col("count") > MAX_PREDECESSOR_EDGES)
        .select("target")
    )
    pinned_vertices = materialize(
        high_degree_vertices.union(labels.df.where("is_fresh").select("id")).distinct()
    )
    unpinned_in_edges = lookup_join(
        active_edges.df, pinned_vertices, ["target"], "left_anti", like=active_edges
    )
    predecessor_lists = unpinned_in_edges.groupBy("target").agg(
        F.collect_list(F.struct(*edge_columns)).alias("feeders")
    )
    relay_predecessors = F.when(
        F.size(F.array_distinct("feeders.source")) <= 2, F.col("feeders")
    )
    predecessor_lookup = materialize(
        predecessor_lists.withColumn("feeders", relay_predecessors).unionByName(
            pinned_vertices.df, allowMissingColumns=True
        )
    )

    usable_predecessors = f"filter(feeders, feeder -> {path_spec.can_join})"
    best_predecessor = f"array_min(transform({usable_predecessors}, feeder -> struct({path_spec.feeder_cost} AS cost, feeder AS edge))).edge"
    shortcut_columns = [
        f"if(is_relay, {shortcut_sql}, {name}) AS {name}"
        for name, shortcut_sql in zip(
            edge_columns, ["feeder.source", *path_spec.joined]
        )
    ]
    return (
        lookup_join(
            active_edges.df,
            predecessor_lookup.select(F.col("target").alias("source"), "feeders"),
            ["source"],
            like=active_edges,
        )
        .withColumn(
            "feeders", F.expr("filter(feeders, feeder -> feeder.source != target)")
        )
        .withColumn(
            "is_relay",
            F.expr("feeders IS NOT NULL AND size(array_distinct(feeders.source)) <= 1"),
        )
        .withColumn("feeder", F.expr(best_predecessor))
        .where("NOT is_relay OR feeder IS NOT NULL")
        .selectExpr("target", *shortcut_columns)
    )


def _iter_propagation_passes(
    seeds: DataFrame, edges: DataFrame, path_spec: _PathSpec
) -> Iterator[DataFrame]:
    active_edges = materialize(
        edges.select("source", "target", *path_spec.columns)
        .where("source != target")
        .distinct()
    )
    labels = materialize(
        _push(seeds.withColumn("is_fresh", F.lit(True)), active_edges, path_spec)
    )
    hops = HOPS_PER_PASS
    yield labels.df
    while (
        not labels.df.where("is_fresh").isEmpty()
        and (
            active_edges := materialize(
                _prune_and_shortcut_edges(active_edges, labels, path_spec, hops)
            )
        ).rows
    ):
        labels = materialize(_push(labels.df, active_edges, path_spec))
        hops = hops + HOPS_PER_PASS
        yield labels.df


def _propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, path_spec: _PathSpec
) -> DataFrame:
    """Return the ``id`` and minimum ``label`` of every vertex reachable from the labelled seeds."""
    return run_iterations(
        seeds.sparkSession, _iter_propagation_passes(seeds, edges, path_spec)
    ).df.drop("is_fresh")


def compute_hops_from_listed(
    transactions: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Return each reachable address's minimum ``hops`` and nearest watchlisted source (smallest address on ties)."""
    vertices = Vertices.of(transactions, watchlist)
    seeds = vertices.df.where("is_listed").selectExpr(
        "id", "struct(0 AS hops, id AS origin) AS label"
    )
    labels = _propagate_min_labels(
        seeds, vertices.edges(transactions).withColumn("length", F.lit(1)), _FEWEST_HOPS
    )
    with_source_address = vertices.name(
        labels.select("id", "label.*"), "origin", "source_address"
    )
    return with_source_address.join(vertices.table.joinable, "id").select(
        "chain", "user_address", "hops", "source_address"
    )


def find_earliest_flagged_funds(
    transactions: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Find when a time-ordered payment path from a watchlisted address first reached each unlisted address.

    A payment is a successful transaction with a timestamp and a positive amount. ``direct`` is true if the address
    was ever paid directly by a watchlisted address.
    """
    payments = transactions.where(
        succeeded() & F.col("block_timestamp").isNotNull() & (amount() > 0)
    )
    vertices = Vertices.of(payments, watchlist)
    edges = vertices.edges(payments, "block_timestamp").where("NOT target_listed")
    temporal_edges = materialize(
        edges.withColumnRenamed("block_timestamp", "arrives_at").distinct()
    ).df
    seeds = (
        temporal_edges.where("source_listed")
        .groupBy(F.col("target").alias("id"))
        .agg(F.min("arrives_at").alias("label"))
    )
    unlisted_edges = temporal_edges.where("NOT source_listed").withColumn(
        "leaves_at", F.col("arrives_at")
    )
    labels = _propagate_min_labels(seeds, unlisted_edges, _EARLIEST_ARRIVAL)
    return (
        labels.join(seeds.selectExpr("id", "true AS direct"), "id", "left")
        .join(vertices.table.joinable, "id")
        .selectExpr(
            "chain",
            "user_address",
            "label AS reached_at",
            "direct IS NOT NULL AS direct",
        )
    )
