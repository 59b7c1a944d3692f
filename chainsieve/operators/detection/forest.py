"""Isolation forests (Liu, Ting and Zhou, ICDM 2008), one per group of feature vectors.

Each tree needs only a few hundred rows regardless of group size, so a hash filter selects one bounded sample
pool per group, large enough for every tree to sample independently. Only these pools are shuffled, and scoring
is a map over all rows. Sampling depends only on the seed and the addresses, not on row order or partitioning.

A forest is stored as one `FOREST_SCHEMA` row: the group's scaling statistics plus arrays with one element per
node. The root of a tree is node 1, and node i has children 2i and 2i + 1. Leaves have feature -1.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.numbers import hash_to_uniform
from chainsieve.operators.detection.models import (
    Columns,
    Model,
    to_column_dict,
    map_with_model,
    to_matrix,
    refit_models,
)
from chainsieve.operators.detection.scaling import (
    SCALING_SCHEMA,
    feature_name,
    fit_scaling,
)
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import DOUBLE, DOUBLES, FEATURES, INTS, LONG, make_schema
from chainsieve.sources.scratch import Measured, as_dataframe, materialize

NODE_ARRAYS_SCHEMA = make_schema(
    tree=INTS, node=INTS, feature=INTS, cut=DOUBLES, sample_rows=INTS
)
FOREST_SCHEMA = make_schema(SCALING_SCHEMA, NODE_ARRAYS_SCHEMA)
LEAF = -1

# Floating-point sums vary in their last bits with summation order. Rounding inputs to this many bits keeps
# that noise from affecting whether two rows compare equal.
SIGNIFICANT_BITS = 44

# Rows per tree traversal batch; small enough for the working arrays to fit in the CPU cache.
TRAVERSAL_BATCH_ROWS = 256


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters: number of trees, sample size per tree and random seed."""

    trees: int = 100
    sample_rows: int = 256
    seed: int = 42


def expected_path_length(rows: np.ndarray) -> np.ndarray:
    """Return the average number of additional splits needed to isolate a point in a node of size ``rows``."""
    n = np.maximum(rows, 3)
    return np.where(
        rows > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, rows - 1.0
    )


def _round_mantissa(values: np.ndarray) -> np.ndarray:
    mantissa, exponent = np.frexp(values)
    return np.ldexp(
        np.round(mantissa * 2.0**SIGNIFICANT_BITS), exponent - SIGNIFICANT_BITS
    )


def _z_scores(scaling: Model, rows: pa.Table) -> np.ndarray:
    stddevs = np.where(
        scaling["deviations"] > 0, _round_mantissa(scaling["deviations"]), np.inf
    )
    return (
        _round_mantissa(to_matrix(rows)) - _round_mantissa(scaling["means"])
    ) / stddevs


def draw_samples(
    group_size: int, settings: ForestSettings, rng: np.random.Generator
) -> np.ndarray:
    """Return the pool indices of each tree's training sample.

    Each tree samples from the whole group. The pool is randomly ordered, so the sampled indices can be remapped
    to its first rows.
    """
    sample_size = min(group_size, settings.sample_rows)
    indices = np.stack(
        [
            rng.choice(group_size, sample_size, replace=False)
            for _ in range(settings.trees)
        ]
    )
    return np.searchsorted(np.unique(indices), indices)


def _draw_splits(
    points: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pick a random non-constant feature and split value per node, or `LEAF` if all features are constant.

    ``points`` holds each node's rows contiguously, and ``sizes`` gives the row count per node.
    """
    nodes = np.arange(len(sizes))
    starts = np.cumsum(sizes) - sizes
    mins = np.minimum.reduceat(points, starts)
    maxs = np.maximum.reduceat(points, starts)
    feature = np.argmax((maxs > mins) * (1 + rng.random(mins.shape)), axis=1)
    low = mins[nodes, feature]
    high = maxs[nodes, feature]
    # Rounding must not push the split value up to the maximum, which would leave the right child empty.
    split_value = np.minimum(
        low + rng.random(len(sizes)) * (high - low), np.nextafter(high, low)
    )
    return np.where(high > low, feature, LEAF), np.where(
        high > low, split_value, np.inf
    )


def _grow_forest(settings: ForestSettings, scaling: Model, pool: pa.Table) -> Model:
    """Build all trees for a group together, breadth-first."""
    rng = np.random.default_rng(settings.seed)
    points = _z_scores(
        scaling, pool.sort_by([("draw", "ascending"), ("user_address", "ascending")])
    )
    samples = draw_samples(scaling["addresses"], settings, rng)
    num_trees, sample_size = samples.shape

    # Track the nodes at the current level and their sampled row indices, ordered by node.
    tree = np.arange(num_trees)
    node = np.ones(num_trees, int)
    sizes = np.full(num_trees, sample_size)
    row_idx, levels = samples.ravel(), []
    while len(node) and len(levels) < math.ceil(math.log2(sample_size)):
        feature, split_value = _draw_splits(points[row_idx], sizes, rng)
        levels.append((tree, node, feature, split_value, sizes))

        is_split = feature != LEAF
        row_idx = row_idx[np.repeat(is_split, sizes)]
        parent = np.repeat(np.arange(is_split.sum()), sizes[is_split])
        child = 2 * parent + (
            points[row_idx, feature[is_split][parent]] > split_value[is_split][parent]
        )
        row_idx = row_idx[np.argsort(child, kind="stable")]
        sizes = np.bincount(child)
        tree = np.repeat(tree[is_split], 2)
        node = (2 * node[is_split, None] + [0, 1]).ravel()
    levels.append(
        (tree, node, np.full(len(node), LEAF), np.full(len(node), np.inf), sizes)
    )
    return {
        **scaling,
        **{
            name: np.concatenate(parts)
            for name, parts in zip(NODE_ARRAYS_SCHEMA.names, zip(*levels))
        },
    }


class _FlattenedForest:
    """A forest stored as complete binary trees in flat arrays, so every traversal takes the same number of steps.

    Node i of a tree is at index ``offset + i``. After reaching a leaf, traversal always goes left, ending at a
    bottom-level entry that stores the leaf's path length.
    """

    def __init__(self, forest: Model):
        depths = np.log2(forest["node"]).astype(int)
        self.depth = depths.max()
        slots_per_tree = 2 ** (self.depth + 1)
        self.offsets = np.arange(forest["tree"].max() + 1) * slots_per_tree

        def scatter(
            nodes: np.ndarray, values: np.ndarray, fill_value: float, mask=...
        ) -> np.ndarray:
            slots = np.full(len(self.offsets) * slots_per_tree, fill_value)
            slots[(self.offsets[forest["tree"]] + nodes)[mask]] = values[mask]
            return slots

        self.feature = scatter(forest["node"], forest["feature"].clip(0), 0)
        self.cut = scatter(forest["node"], forest["cut"], np.inf)
        self.rows = scatter(forest["node"], forest["sample_rows"], 0)
        bottom_nodes = forest["node"] << (self.depth - depths)
        path_lengths = depths + expected_path_length(forest["sample_rows"])
        self.path = scatter(
            bottom_nodes, path_lengths, 0.0, mask=forest["feature"] == LEAF
        )
        self.typical_path = float(expected_path_length(self.rows[1]))

    def descend(self, points: np.ndarray) -> list[np.ndarray]:
        """Traverse all trees and return, for each depth, every point's flat node index in every tree."""
        row_starts = np.arange(0, points.size, points.shape[1])[:, None]
        paths = [np.broadcast_to(self.offsets + 1, (len(points), len(self.offsets)))]
        for _ in range(self.depth):
            node_idx = paths[-1]
            goes_right = points.take(
                row_starts + self.feature.take(node_idx)
            ) > self.cut.take(node_idx)
            paths.append(2 * node_idx - self.offsets + goes_right)
        return paths

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return the anomaly score of each point."""
        if self.depth == 0:
            return np.full(len(points), 0.5)
        mean_path_length = _round_mantissa(
            self.path.take(self.descend(points)[-1]).mean(axis=1)
        )
        return 2.0 ** (-mean_path_length / self.typical_path)

    def shares(self, points: np.ndarray) -> np.ndarray:
        """Return each feature's share of the total log2 reduction in node size along each point's paths."""
        bits = np.zeros(points.shape)
        paths = self.descend(points)
        for parents, children in zip(paths, paths[1:]):
            point, tree = np.nonzero(self.rows[children])
            parent = parents[point, tree]
            child = children[point, tree]
            np.add.at(
                bits,
                (point, self.feature[parent]),
                np.log2(self.rows[parent] / self.rows[child]),
            )
        return (
            bits / bits.sum(axis=1, keepdims=True)
            if self.depth
            else bits + 1 / points.shape[1]
        )


def _apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], points: np.ndarray
) -> np.ndarray:
    starts = range(0, len(points), TRAVERSAL_BATCH_ROWS)
    return np.concatenate(
        [func(points[start : start + TRAVERSAL_BATCH_ROWS]) for start in starts]
    )


def _flatten_forest(forest: Model) -> Model:
    return {**forest, "trees": _FlattenedForest(forest)}


def _score_batch(forest: Model | None, rows: pa.Table) -> Columns:
    if forest is None:
        return {
            **to_column_dict(rows),
            "addresses": pa.nulls(len(rows)),
            "score": pa.nulls(len(rows)),
        }
    scores = _apply_in_chunks(forest["trees"].scores, _z_scores(forest, rows))
    return {
        **to_column_dict(rows),
        "addresses": np.full(len(rows), forest["addresses"]),
        "score": scores,
    }


def _attribute_batch(forest: Model | None, rows: pa.Table) -> Columns | None:
    if forest is None:
        return None
    points = _z_scores(forest, rows)
    return {
        **to_column_dict(rows),
        "z_scores": points,
        "shares": _apply_in_chunks(forest["trees"].shares, points),
    }


def fit_forests(
    vectors: DataFrame, by: str = "chain", settings: ForestSettings = ForestSettings()
) -> Measured:
    """Fit one isolation forest per group on its standardised vectors."""
    scaling = materialize(fit_scaling(vectors, by))
    # Oversample by ten standard deviations so that the risk of an undersized pool is negligible.
    max_sampled_rows = settings.trees * settings.sample_rows
    pool_size = max_sampled_rows + 10 * math.sqrt(max_sampled_rows) + 100
    with_group_size = lookup_join(vectors, scaling.select(by, "addresses"), [by])
    with_sample_key = with_group_size.withColumn(
        "draw", hash_to_uniform("user_address", settings.seed)
    )
    pools = with_sample_key.where(F.col("draw") * F.col("addresses") < pool_size)
    return materialize(
        refit_models(
            pools, scaling.df, by, partial(_grow_forest, settings), FOREST_SCHEMA
        )
    )


def score_vectors(
    vectors: DataFrame | Measured, forests: Measured, by: str = "chain"
) -> DataFrame:
    """Add the anomaly ``score`` of each unscaled ``vector`` and its forest's training group size, ``addresses``.

    Scores range from 0 to 1 and exceed 0.5 for easily isolated rows. Both columns are null if the group has no forest.
    """
    schema = make_schema(as_dataframe(vectors).schema, addresses=LONG, score=DOUBLE)
    return map_with_model(vectors, forests, by, _score_batch, schema, _flatten_forest)


def attribute_scores(
    scored: DataFrame, forests: Measured, by: str = "chain"
) -> DataFrame:
    """Attribute anomaly scores to features, returning one row per scored address and feature.

    A split that sends an address to a child with a fraction f of the parent's sampled rows adds -log2(f) to its
    feature's weight. ``share`` is that weight summed over all trees and normalised, so the ``contribution``
    values sum to the score.
    """
    schema = make_schema(scored.schema, z_scores=DOUBLES, shares=DOUBLES)
    attributions_sql = "transform(shares, (s, i) -> struct(-s AS rank_key, i, vector[i] AS value, z_scores[i] AS z, s AS share))"
    ranked = map_with_model(
        scored, forests, by, _attribute_batch, schema, _flatten_forest
    ).selectExpr(
        by,
        "user_address",
        "score",
        f"posexplode(sort_array({attributions_sql})) AS (position, part)",
    )
    return ranked.select(
        by,
        "user_address",
        "score",
        (F.col("position") + 1).alias("feature_rank"),
        feature_name("part.i").alias("feature"),
        F.col("part.value").alias("feature_value"),
        F.col("part.z").alias("z_score"),
        "part.share",
        (F.col("score") * F.col("part.share")).alias("contribution"),
    )


def forests_to_nodes(forests: DataFrame, by: str = "chain") -> DataFrame:
    """Explode forests into one row per node, with named features. Leaves have a null ``feature`` and ``cut``."""
    nodes = forests.select(by, F.inline(F.arrays_zip(*NODE_ARRAYS_SCHEMA.names)))
    return nodes.select(
        by,
        "tree",
        "node",
        (F.length(F.bin("node")) - 1).alias("depth"),
        feature_name("feature").alias("feature"),
        F.when(F.col("feature") != LEAF, F.col("cut")).alias("cut"),
        "sample_rows",
    )


def forests_from_nodes(
    nodes: DataFrame, scaling: DataFrame, by: str = "chain"
) -> DataFrame:
    """Rebuild forests from the output of `forests_to_nodes`.

    The collected arrays are bounded because a forest has fewer than two nodes per sampled row.
    """
    feature_sql = f"int(coalesce(array_position(array{FEATURES}, feature) - 1, {LEAF})) AS feature"
    node_sql = f"struct(tree, node, {feature_sql}, coalesce(cut, double('inf')) AS cut, sample_rows)"
    collected = nodes.groupBy(by).agg(F.expr(f"collect_list({node_sql}) AS nodes"))
    return scaling.join(collected, by).select(
        by,
        *SCALING_SCHEMA.names,
        *(f"nodes.{name}" for name in NODE_ARRAYS_SCHEMA.names),
    )
