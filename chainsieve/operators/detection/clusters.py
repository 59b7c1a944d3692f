"""K-means on standardised features, fitted for all groups at once and independent of partitioning.

Initial centroids come from a lightweight coreset (Bachem, Lucic and Krause, KDD 2018): a bounded, weighted
sample that favours distant points, which dominate the cost for heavy-tailed features. Lloyd's algorithm then
runs over all rows, shuffling only partial sums, until almost no cluster assignments change.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.functions.numbers import hash_to_uniform
from chainsieve.operators.detection.models import (
    Columns,
    Model,
    to_column_dict,
    fit_models,
    map_with_model,
    to_matrix,
    refit_models,
)
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import (
    BOOLEAN,
    DOUBLE,
    DOUBLES,
    FEATURES,
    INT,
    LONG,
    make_schema,
)
from chainsieve.sources.scratch import Measured, materialize

NUM_CLUSTERS = 8
CORESET_ROWS = 4000
NUM_RESTARTS = 10
MAX_STEPS = 300

# A group has converged when at most this fraction of its rows is closer to another cluster's mean.
CONVERGENCE_FRACTION = 0.005

# Rows are assigned to the nearest centroid in ``anchors``. ``means`` holds the centroids for the next iteration,
# which are the means of the currently assigned clusters if ``is_exact`` is true.
CENTROIDS_SCHEMA = make_schema(
    anchors=DOUBLES, means=DOUBLES, is_exact=BOOLEAN, is_settled=BOOLEAN
)
PARTIAL_SUMS_SCHEMA = make_schema(
    cluster=INT, size=LONG, moved=LONG, sums=DOUBLES, reach=DOUBLE, farthest=DOUBLES
)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = (points - centre for centre in centres.reshape(-1, points.shape[1]))
    return np.column_stack(
        [np.einsum("ij,ij->i", offset, offset) for offset in offsets]
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose up to ``k`` centroids with weighted k-means++, stopping early if no distinct points remain."""
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        new_centre_costs = (
            weights * _squared_distances(points, points[centre_indices[-1]])[:, 0]
        )
        sampling_weights = (
            new_centre_costs
            if len(centre_indices) == 1
            else np.minimum(sampling_weights, new_centre_costs)
        )
    return points[centre_indices]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    assignments = None
    for _ in range(MAX_STEPS):
        new_assignments = np.argmin(
            np.square(centres).sum(axis=1) - 2 * points @ centres.T, axis=1
        )
        if np.array_equal(new_assignments, assignments):
            break
        assignments = new_assignments
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return centres


def _cluster_coreset(k: int, seed: int, coreset: pa.Table) -> Model:
    """Run weighted k-means `NUM_RESTARTS` times and return the model with the lowest cost."""
    coreset = coreset.sort_by("user_address")
    points = to_matrix(coreset)
    weights = coreset["weight"].to_numpy()
    rng = np.random.default_rng(seed)
    runs = [
        _refine_centroids(points, weights, _init_centroids(points, weights, k, rng))
        for _ in range(NUM_RESTARTS)
    ]
    # Compare costs in single precision so that floating-point error does not break ties between equally good runs.
    best_centres = min(
        runs,
        key=lambda centres: np.float32(
            weights @ _squared_distances(points, centres).min(axis=1)
        ),
    )
    return {
        "anchors": best_centres,
        "means": best_centres,
        "is_exact": False,
        "is_settled": False,
    }


def _partial_sums(by: str, centres: Model, rows: pa.Table) -> Columns | None:
    """Aggregate rows by their nearest mean into `PARTIAL_SUMS_SCHEMA`; ``moved`` counts rows that changed cluster."""
    if centres["is_settled"]:
        return None
    points = to_matrix(rows)
    squared_distances = _squared_distances(points, centres["means"])
    assignments = squared_distances.argmin(axis=1)
    cluster_ids = np.unique(assignments)
    is_member = assignments == cluster_ids[:, None]
    farthest_indices = np.where(is_member, squared_distances.min(axis=1), -1).argmax(
        axis=1
    )
    return {
        by: rows[by].take(farthest_indices),
        "cluster": cluster_ids,
        "size": is_member.sum(axis=1),
        "moved": (
            is_member
            & (
                assignments
                != _squared_distances(points, centres["anchors"]).argmin(axis=1)
            )
        ).sum(axis=1),
        "sums": is_member @ points,
        "reach": np.sqrt(squared_distances[farthest_indices, cluster_ids]).round(10),
        "farthest": points[farthest_indices],
    }


def _update_centroids(k: int, centres: Model, totals: pa.Table) -> Model:
    """Run the update step of Lloyd's algorithm, storing the previous ``means`` as the new ``anchors``."""
    totals = totals.sort_by("cluster")
    cluster_ids, sizes, reassigned_counts, radii = (
        totals[name].to_numpy() for name in ("cluster", "size", "moved", "reach")
    )
    means = to_matrix(totals, "sums") / sizes[:, None]
    previous_means = centres["means"].reshape(-1, means.shape[1])[cluster_ids]
    if len(means) < k and radii.max() > 0:
        # There are fewer than k clusters but distinct rows remain: seed one with the row farthest from its centroid.
        means = np.vstack([means, to_matrix(totals, "farthest")[radii.argmax()]])
        return {
            "anchors": previous_means,
            "means": means,
            "is_exact": False,
            "is_settled": False,
        }
    if (
        centres["is_exact"]
        and reassigned_counts.sum() <= CONVERGENCE_FRACTION * sizes.sum()
    ):
        return {**centres, "is_settled": True}
    is_fixed_point = np.allclose(previous_means, means, rtol=0, atol=1e-12)
    return {
        "anchors": previous_means,
        "means": means,
        "is_exact": True,
        "is_settled": is_fixed_point,
    }


def _assign_clusters(centres: Model, rows: pa.Table) -> Columns:
    points = to_matrix(rows)
    assignments = _squared_distances(points, centres["anchors"]).argmin(axis=1)
    distances = np.linalg.norm(
        points - centres["means"].reshape(-1, points.shape[1])[assignments], axis=1
    )
    return {**to_column_dict(rows), "cluster": assignments, "distance": distances}


def _lloyd_step(
    z_scores: Measured, centres: Measured, by: str, k: int, width: int
) -> Measured:
    schema = make_schema(z_scores.df.select(by).schema, PARTIAL_SUMS_SCHEMA)
    totals = (
        map_with_model(z_scores, centres, by, partial(_partial_sums, by), schema)
        .groupBy(by, "cluster")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(moved) AS moved"),
            F.expr(
                f"array({', '.join(f'sum(sums[{position}])' for position in range(width))}) AS sums"
            ),
            F.expr("max(reach) AS reach"),
            F.expr("max(struct(reach, farthest)).farthest AS farthest"),
        )
    )
    updated_centres = refit_models(
        totals, centres.df, by, partial(_update_centroids, k), CENTROIDS_SCHEMA
    )
    return materialize(updated_centres.unionByName(centres.df.where("is_settled")))


def _build_coresets(z_scores: DataFrame, seed: int, width: int) -> DataFrame:
    """Sample about `CORESET_ROWS` weighted rows per group, since squared norms sum to at most ``addresses * width``."""
    squared_norm = "aggregate(vector, 0D, (total, z) -> total + z * z)"
    probability = F.expr(
        f"least(1, {CORESET_ROWS / 2} * (1 + {squared_norm} / {width}) / addresses)"
    )
    return z_scores.where(
        hash_to_uniform("user_address", seed) < probability
    ).withColumn("weight", 1 / probability)


def _rank_clusters_by_size(members: DataFrame, by: str) -> DataFrame:
    cluster_sizes = members.groupBy(by, "cluster").agg(
        F.count("*").alias("cluster_size"), F.min("user_address").alias("first_member")
    )
    rank_window = Window.partitionBy(by).orderBy(F.desc("cluster_size"), "first_member")
    ranked_clusters = materialize(
        cluster_sizes.withColumn("cluster_id", F.row_number().over(rank_window) - 1)
    )
    return lookup_join(members, ranked_clusters, [by, "cluster"])


def cluster_addresses(
    z_scores: DataFrame,
    by: str = "chain",
    k: int = NUM_CLUSTERS,
    seed: int = 42,
    width: int = len(FEATURES),
) -> DataFrame:
    """Return each address's ``cluster_id``, ``cluster_size`` and ``distance`` to the cluster mean.

    Clusters are numbered from 0 in descending order of size.
    ``z_scores`` is the output of `standardize`, with vectors of ``width`` elements.
    """
    points = materialize(z_scores.select(by, "user_address", "vector", "addresses"))
    centres = materialize(
        fit_models(
            _build_coresets(points.df, seed, width),
            by,
            partial(_cluster_coreset, k, seed),
            CENTROIDS_SCHEMA,
        )
    )
    for _ in range(MAX_STEPS):
        centres = _lloyd_step(points.select(by, "vector"), centres, by, k, width)
        if centres.df.where("NOT is_settled").isEmpty():
            break
    else:
        raise RuntimeError(f"the clusters had not settled after {MAX_STEPS} steps")
    schema = make_schema(
        points.df.select(by, "user_address").schema, cluster=INT, distance=DOUBLE
    )
    members = materialize(
        map_with_model(points, centres, by, _assign_clusters, schema)
    ).df
    return _rank_clusters_by_size(members, by).select(
        by, "user_address", "cluster_id", "cluster_size", "distance"
    )
