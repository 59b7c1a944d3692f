"""Partition each group's feature space into cells of bounded size and find the cells near a query point.

Cells are the leaves of a k-d tree built on a fixed fraction of the points. Trees for large groups are built in
layers: the top of the tree first, then its subtrees in parallel. Each node also stores the bounding box and point
count of its subtree, which lets a search prune whole subtrees. A point's ``id`` is treated as an extra
coordinate, so duplicate points can be split and distance ties are broken the same way as in the search.
A region is a subtree whose cells can be searched by a single task.
"""

from collections import deque
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chainsieve.functions.numbers import hash_to_uniform
from chainsieve.operators.detection.models import (
    Columns,
    Model,
    to_column_dict,
    repartition_and_group,
    map_with_model,
    to_matrix,
    refit_models,
)
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import DOUBLES, INT, INTS, LONGS, make_schema
from chainsieve.session import get_shuffle_partitions, get_max_task_rows
from chainsieve.sources.scratch import Measured, materialize
from chainsieve.sources.tables import empty_table

# Distances are rounded to this many decimals so that floating-point error does not break ties.
DECIMALS = 9

# Nodes with more sampled points than this are split.
SAMPLES_PER_CELL = 64

# A split is unbalanced if either child gets less than this number or this fraction of the node's sampled points.
MIN_CHILD_SAMPLES = SAMPLES_PER_CELL // 3
MIN_CHILD_FRACTION = 0.005

# Number of nearest cells visited per point even when searching with slack. Most points need no more.
GUARANTEED_VISITS = 4

# A node's children are at indices ``left`` and ``left + 1``; ``left`` is 0 for a leaf.
TREE_SCHEMA = make_schema(axis=INTS, cut=DOUBLES, left=INTS)
BOUNDING_BOXES_SCHEMA = make_schema(
    left=INTS, sizes=LONGS, lows=DOUBLES, highs=DOUBLES, regions=INTS
)


def euclidean_norms(differences: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row, rounded to `DECIMALS` places."""
    return np.sqrt(np.einsum("ij,ij->i", differences, differences)).round(DECIMALS)


def is_within_bound(
    distance: np.ndarray, point_id: np.ndarray, radius: np.ndarray, last_id: np.ndarray
) -> np.ndarray:
    """Return whether ``(distance, point_id) <= (radius, last_id)`` in lexicographic order."""
    return (distance < radius) | ((distance == radius) & (point_id <= last_id))


def _split_coordinates(points: pa.Table) -> np.ndarray:
    """Return each vector with its id appended, rounded so that floating-point error does not change the splits."""
    return np.column_stack(
        [to_matrix(points).round(DECIMALS + 2), points["id"].to_numpy()]
    )


def _choose_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and split value that maximise the variance between children, preferring balanced splits."""
    num_points = len(points)
    id_axis = points.shape[1] - 1
    sorted_coords = np.sort(points, axis=0)
    offsets = sorted_coords[:, :id_axis] - sorted_coords[0, :id_axis]
    (diameter,) = euclidean_norms(offsets[-1:])
    if diameter == 0:
        return id_axis, sorted_coords[(num_points - 1) // 2, id_axis]

    # Entry [i, axis] of these arrays describes the split after the i-th smallest value on that axis.
    left_sizes = np.arange(1, num_points)[:, None]
    prefix_sums = np.cumsum(offsets, axis=0)
    gains = np.square(prefix_sums[-1] * left_sizes / num_points - prefix_sums[:-1]) / (
        left_sizes * (num_points - left_sizes)
    )
    is_valid = offsets[1:] > offsets[:-1]
    is_balanced = is_valid & (
        np.minimum(left_sizes, num_points - left_sizes)
        >= max(MIN_CHILD_SAMPLES, num_points * MIN_CHILD_FRACTION)
    )
    best_split = np.argmax(
        np.where(is_balanced if is_balanced.any() else is_valid, gains, -1)
    )

    row, axis = np.unravel_index(best_split, gains.shape)
    left_max, right_min = sorted_coords[row : row + 2, axis]
    return axis, min((left_max + right_min) / 2, np.nextafter(right_min, left_max))


def _grow_subtree(sample: pa.Table) -> pa.Table:
    """Build one cell's subtree as a row of group key, ``cell`` and `TREE_SCHEMA`. Children follow their parent."""
    nodes = []
    queue = deque([_split_coordinates(sample)])
    while queue:
        points = queue.popleft()
        if len(points) <= SAMPLES_PER_CELL:
            nodes.append((0, 0.0, 0))
            continue
        axis, split_value = _choose_split(points)
        nodes.append((axis, split_value, len(nodes) + len(queue) + 1))
        queue += [
            points[points[:, axis] <= split_value],
            points[points[:, axis] > split_value],
        ]
    subtree = sample.drop_columns(["id", "vector"])[:1]
    for field, values in zip(to_arrow_schema(TREE_SCHEMA), zip(*nodes)):
        subtree = subtree.append_column(field, pa.array([values], field.type))
    return subtree


def _attach_subtrees(tree: Model | None, subtrees: pa.Table) -> Model:
    """Merge subtrees into the tree, replacing each cell with its subtree's root and appending the other nodes."""
    nodes = list(zip(*(tree[name] for name in TREE_SCHEMA.names))) if tree else [None]
    for subtree in subtrees.sort_by("cell").to_pylist():
        left_children = [left and left + len(nodes) - 1 for left in subtree["left"]]
        nodes[subtree["cell"]], *descendants = zip(
            subtree["axis"], subtree["cut"], left_children
        )
        nodes += descendants
    return dict(zip(TREE_SCHEMA.names, zip(*nodes)))


def _assign_cells(tree: Model | None, rows: pa.Table) -> Columns:
    """Assign each row to a leaf ``cell``. A group too small to be sampled has no tree and forms a single cell."""
    points = _split_coordinates(rows)
    cell = np.zeros(len(rows), int)
    while tree and len(active_rows := np.flatnonzero(tree["left"][cell])):
        node = cell[active_rows]
        cell[active_rows] = tree["left"][node] + (
            points[active_rows, tree["axis"][node]] > tree["cut"][node]
        )
    return {**to_column_dict(rows), "cell": cell}


def _assign_regions(
    left: np.ndarray, sizes: np.ndarray, region_rows: int
) -> np.ndarray:
    """Map each node to its highest ancestor with at most ``region_rows`` points, or to itself if there is none."""
    regions = np.arange(len(left))
    for node in np.flatnonzero((left > 0) & (sizes <= region_rows)):
        regions[left[node] : left[node] + 2] = regions[node]
    return regions


def _compute_bounding_boxes(
    region_rows: int, tree: Model | None, extents: pa.Table
) -> Model:
    """Compute the bounding box, size and region of every node from the per-axis extents of the cells."""
    left = tree["left"] if tree else np.zeros(1, int)
    cell = extents["cell"].to_numpy()
    axis = extents["axis"].to_numpy()
    shape = (len(left), axis.max() + 1)
    sizes = np.zeros(len(left), int)
    lows = np.full(shape, np.inf)
    highs = np.full(shape, -np.inf)
    sizes[cell], lows[cell, axis], highs[cell, axis] = (
        extents[name].to_numpy() for name in ("size", "low", "high")
    )
    for node in np.flatnonzero(left)[::-1]:
        children = slice(left[node], left[node] + 2)
        sizes[node], lows[node], highs[node] = (
            sizes[children].sum(),
            lows[children].min(0),
            highs[children].max(0),
        )
    return {
        "left": left,
        "sizes": sizes,
        "lows": lows,
        "highs": highs,
        "regions": _assign_regions(left, sizes, region_rows),
    }


def _grow_trees(sample: DataFrame, by: str, max_points: int) -> Measured:
    """Build each group's tree (`TREE_SCHEMA`) from a sample of at most ``max_points``, within the task row limit."""
    max_task_rows = max(get_max_task_rows(sample.sparkSession), 4 * SAMPLES_PER_CELL)
    assigned_points = sample.select(
        by, "user_address", "id", "vector", F.lit(0).alias("cell")
    )
    trees = Measured(
        empty_table(
            sample.sparkSession, make_schema(sample.select(by).schema, TREE_SCHEMA)
        ),
        0,
        0,
    )

    def extend_trees(points: DataFrame) -> Measured:
        cells = repartition_and_group(
            points.select(by, "cell", "id", "vector"), by, "cell"
        )
        subtrees = cells.applyInArrow(
            _grow_subtree, make_schema(points.select(by, "cell").schema, TREE_SCHEMA)
        )
        completed_trees = trees.df.join(points.select(by).distinct(), by, "left_anti")
        return materialize(
            refit_models(
                subtrees, trees.df, by, _attach_subtrees, TREE_SCHEMA
            ).unionByName(completed_trees)
        )

    if max_points <= max_task_rows:
        return extend_trees(assigned_points)
    for layer in count(1):
        cell_counts = materialize(assigned_points.groupBy(by, "cell").count())
        with_counts = lookup_join(assigned_points, cell_counts, [by, "cell"])
        trees = extend_trees(
            with_counts.where(
                hash_to_uniform("user_address", layer) * F.col("count") < max_task_rows
            )
        )
        if cell_counts.df.where(F.col("count") > max_task_rows).isEmpty():
            return trees
        oversized_cell_points = with_counts.where(
            F.col("count") > max_task_rows
        ).select(assigned_points.columns)
        assigned_points = materialize(
            map_with_model(
                oversized_cell_points,
                trees,
                by,
                _assign_cells,
                make_schema(assigned_points.schema),
            )
        ).df


def index_points(
    points: Measured, is_candidate: Column, by: str, cell_rows: int
) -> tuple[Measured, Measured]:
    """Return the points with their ``cell`` and the bounding boxes (`BOUNDING_BOXES_SCHEMA`) of each group's candidates.

    Each cell holds at most about ``cell_rows`` candidates, regardless of group sizes.
    """
    sample = points.df.where(
        is_candidate
        & (hash_to_uniform("user_address", 0) < SAMPLES_PER_CELL / cell_rows)
    )
    trees = _grow_trees(sample, by, points.rows)
    assigned_points = materialize(
        map_with_model(
            points, trees, by, _assign_cells, make_schema(points.df.schema, cell=INT)
        )
    )
    coordinates = assigned_points.df.where(is_candidate).selectExpr(
        by, "cell", "posexplode(array_append(vector, double(id))) AS (axis, x)"
    )
    extents = coordinates.groupBy(by, "cell", "axis").agg(
        F.count("*").alias("size"), F.min("x").alias("low"), F.max("x").alias("high")
    )
    # Size regions so that every partition gets one and each task has room for rows replicated from other regions.
    spark = points.df.sparkSession
    region_rows = min(
        points.rows // get_shuffle_partitions(spark), get_max_task_rows(spark) // 2
    )
    return assigned_points, materialize(
        refit_models(
            extents,
            trees.df,
            by,
            partial(_compute_bounding_boxes, region_rows),
            BOUNDING_BOXES_SCHEMA,
        )
    )


class CellSearch:
    """Branch-and-bound search of one group's bounding boxes for a batch of query points.

    Each point has an upper bound on its k-th neighbour: a ``radius``, plus a ``last_id`` to break ties at exactly
    that distance. The bound is tightened whenever it fully contains a box with at least ``k`` candidates.
    The traversal is vectorised over (query row, node) pairs.
    """

    def __init__(self, boxes: Model, points: np.ndarray, radius: np.ndarray, k: int):
        self._left = boxes["left"]
        self._sizes = boxes["sizes"]
        lows, highs = (
            boxes[name].reshape(len(self._left), -1) for name in ("lows", "highs")
        )
        self._lows = lows[:, :-1]
        self._first_ids = lows[:, -1]
        self._highs = highs[:, :-1]
        self._last_ids = highs[:, -1]
        self._points, self._k = points, k
        self.radius = radius.copy()
        self.last_id = np.full(len(points), np.inf)

    def _distance_range(
        self, row: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lower_gap = self._lows[node] - self._points[row]
        upper_gap = self._points[row] - self._highs[node]
        return euclidean_norms(
            np.maximum(lower_gap, upper_gap).clip(0)
        ), euclidean_norms(np.minimum(lower_gap, upper_gap))

    def _is_in_reach(
        self, row: np.ndarray, node: np.ndarray, min_dist: np.ndarray
    ) -> np.ndarray:
        return (self._sizes[node] > 0) & is_within_bound(
            min_dist, self._first_ids[node], self.radius[row], self.last_id[row]
        )

    def _tighten(self, row: np.ndarray, node: np.ndarray, max_dist: np.ndarray) -> None:
        last_id = self._last_ids[node]
        can_tighten = (self._sizes[node] >= self._k) & is_within_bound(
            max_dist, last_id, self.radius[row], self.last_id[row]
        )
        bound_order = np.flatnonzero(can_tighten)[
            np.lexsort((last_id[can_tighten], max_dist[can_tighten]))
        ]
        updated_rows, first_indices = np.unique(row[bound_order], return_index=True)
        self.radius[updated_rows] = max_dist[bound_order[first_indices]]
        self.last_id[updated_rows] = last_id[bound_order[first_indices]]

    def visits(self, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query row, cell) pairs where the cell may hold one of the point's ``k`` nearest candidates.

        With ``slack``, a point whose bound was never tightened skips cells beyond its `GUARANTEED_VISITS` nearest,
        unless they are within ``radius / (1 + slack)``.
        """
        row = np.arange(len(self._points))
        node = np.zeros(len(self._points), int)
        candidate_pairs = []
        while len(row):
            min_dist, max_dist = self._distance_range(row, node)
            self._tighten(row, node, max_dist)
            is_leaf = self._left[node] == 0
            candidate_pairs.append((row[is_leaf], node[is_leaf], min_dist[is_leaf]))
            should_descend = ~is_leaf & self._is_in_reach(row, node, min_dist)
            row = np.repeat(row[should_descend], 2)
            node = (self._left[node[should_descend], None] + [0, 1]).ravel()

        row, cell, min_dist = map(np.concatenate, zip(*candidate_pairs))
        distance_order = np.lexsort((self._first_ids[cell], min_dist, row))
        in_bound_indices = distance_order[
            self._is_in_reach(row, cell, min_dist)[distance_order]
        ]
        row = row[in_bound_indices]
        cell = cell[in_bound_indices]
        min_dist = min_dist[in_bound_indices]

        is_among_nearest = (
            np.arange(len(row)) - np.searchsorted(row, row) < GUARANTEED_VISITS
        )
        was_tightened = np.isfinite(self.last_id[row])
        should_visit = (
            is_among_nearest
            | was_tightened
            | (min_dist * (1 + slack) <= self.radius[row])
        )
        return row[should_visit], cell[should_visit]
