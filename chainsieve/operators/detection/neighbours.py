"""Exact k-nearest-neighbour search within each group, without an all-pairs comparison.

1. Partition the feature space into cells of bounded size, and group adjacent cells into regions that fit in one task.
2. Use each query point's own cell to get an upper bound on the distance to its k-th neighbour.
3. Search only the cells within that bound, typically three or four.
4. Send queries to the remote regions they need, and replicate the candidates found there to the query's region,
   deduplicated across queries.
5. Finish the search in each region over its local and replicated candidates, so neighbour lists are never shuffled.

Neighbours are ranked by rounded Euclidean distance, with ties broken by the smaller ``id``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.detection.cells import (
    DECIMALS,
    CellSearch,
    is_within_bound,
    index_points,
    euclidean_norms,
)
from chainsieve.operators.detection.models import (
    Columns,
    Model,
    to_column_dict,
    flatten_column,
    map_with_model,
    map_cogroups,
    to_matrix,
    to_list_array,
    split_groups,
)
from chainsieve.operators.joins import HotKeys, lookup_join
from chainsieve.schemas import DOUBLE, DOUBLES, INT, INTS, LONG, LONGS, make_schema
from chainsieve.sources.scratch import Measured, measure, materialize

NEIGHBOURS_SCHEMA = make_schema(id=LONG, neighbours=LONGS, distances=DOUBLES)
CELL_ROWS = 1500

# Number of pairwise distances a task computes per block.
BLOCK_SIZE = 100_000

# Approximate limit on the query-candidate pairs a task buffers across cells before selecting the nearest.
MAX_BUFFERED_PAIRS = 1_000_000

# Two distances that round to the same value differ by less than this.
ROUNDING_TOLERANCE = 2 * 10.0**-DECIMALS

# Error bound for a squared distance computed by matrix product, relative to the sum of the two squared norms.
PRODUCT_ERROR = 2e-14


def _estimate_squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, fast squared-distance estimates and per-point error bounds for each block of points."""
    centre = np.median(candidates, axis=0)
    points = points - centre
    candidates = candidates - centre
    point_sq_norms = np.square(points).sum(axis=1)
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    # The product of these two matrices is |p|^2 - 2 p.c + |c|^2 for every point p and candidate c.
    left = np.column_stack([-2 * points, point_sq_norms, np.ones(len(points))])
    right = np.vstack([candidates.T, np.ones(len(candidates)), candidate_sq_norms])
    step = max(1, BLOCK_SIZE // len(candidates))
    for start in range(0, len(points), step):
        block = slice(start, start + step)
        yield block, left[block] @ right, PRODUCT_ERROR * (
            point_sq_norms[block] + candidate_sq_norms.max()
        )


def _kth_distance_upper_bound(
    estimates: np.ndarray, errors: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on each point's rounded distance to its k-th nearest candidate."""
    if estimates.shape[1] < k:
        return np.full(len(estimates), np.inf)
    return (
        np.sqrt(np.partition(estimates, k - 1, axis=1)[:, k - 1].clip(0) + errors)
        + ROUNDING_TOLERANCE
    )


def _shortlist(row: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest distances and near ties, using one fast numeric sort."""
    counts = np.bincount(row)
    kth_idx = np.cumsum(counts) - counts + counts.clip(max=k) - 1
    sort_key = row * (distance.max(initial=0) + 1) + distance
    return np.flatnonzero(sort_key <= np.sort(sort_key)[kth_idx[row]])


def _select_k_nearest(
    row: np.ndarray,
    distance: np.ndarray,
    neighbour: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Columns:
    """Select each query's ``k`` nearest candidates as `NEIGHBOURS_SCHEMA` columns.

    The input pairs must be grouped by ``row``, the query's index in ``ids``.
    """
    selected = _shortlist(row, distance, k)
    counts = np.bincount(row[selected], minlength=len(ids))

    # Only queries with more than k shortlisted pairs need the slower exact sort to break ties.
    has_ties = counts[row[selected]] > k
    to_sort = selected[has_ties]
    selected[has_ties] = to_sort[
        np.lexsort((neighbour[to_sort], distance[to_sort], row[to_sort]))
    ]
    position_in_row = np.arange(len(selected)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )

    selected = selected[position_in_row < k]
    counts = counts.clip(max=k)
    return {
        "id": ids,
        "neighbours": to_list_array(neighbour[selected], counts),
        "distances": to_list_array(distance[selected], counts),
    }


def _prune_duplicate_candidates(
    cell: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell's candidate vectors and ids, keeping only the ``k`` smallest ids per distinct vector."""
    vectors = to_matrix(cell)
    ids = cell["id"].to_numpy()
    order = np.lexsort((ids, *vectors.T))
    vectors, ids = vectors[order], ids[order]
    keep_mask = np.ones(len(ids), bool)
    keep_mask[k:] = (vectors[k:] != vectors[:-k]).any(axis=1)
    return vectors[keep_mask], ids[keep_mask]


def _add_initial_radius(k: int, cell: pa.Table, points: pa.Table) -> Columns:
    """Add a search ``radius`` covering ``k`` candidates in each point's own cell, or infinity if there are fewer."""
    radius = np.full(len(points), np.inf)
    if len(cell) >= k:
        for block, estimates, errors in _estimate_squared_distances(
            to_matrix(points), to_matrix(cell)
        ):
            radius[block] = _kth_distance_upper_bound(estimates, errors, k)
    return {**to_column_dict(points), "radius": radius}


def _plan_cell_searches(
    k: int, slack: float, boxes: Model | None, points: pa.Table
) -> Columns | None:
    """Add each point's ``region``, the ``cells`` to search, and the ``other_regions`` containing those cells."""
    if boxes is None:
        return None
    search = CellSearch(boxes, to_matrix(points), points["radius"].to_numpy(), k)
    regions = boxes["regions"]
    row, cell = search.visits(slack)
    home_region = regions[points["cell"].to_numpy()]
    query_idx, region = np.divmod(
        np.unique(row * len(regions) + regions[cell]), len(regions)
    )
    is_remote = region != home_region[query_idx]
    return {
        **to_column_dict(points),
        "radius": search.radius,
        "last_id": search.last_id,
        "region": home_region,
        "cells": to_list_array(cell, np.bincount(row, minlength=len(points))),
        "other_regions": to_list_array(
            region[is_remote], np.bincount(query_idx[is_remote], minlength=len(points))
        ),
    }


def _search_cell(
    k: int, cell_candidates: tuple[np.ndarray, np.ndarray], visitors: pa.Table
) -> pa.Table:
    """Search one cell, pruning candidates by estimated distance and ranking the rest by exact distance."""
    points, (candidates, candidate_ids) = to_matrix(visitors), cell_candidates
    ids, radius, last_id = (
        visitors[name].to_numpy() for name in ("id", "radius", "last_id")
    )
    results = []
    for block, estimates, errors in _estimate_squared_distances(points, candidates):
        bound = (
            np.minimum(radius[block], _kth_distance_upper_bound(estimates, errors, k))
            + ROUNDING_TOLERANCE
        )
        row, column = np.divmod(
            np.flatnonzero(estimates <= (np.square(bound) + errors)[:, None]),
            len(candidates),
        )
        differences = points[block].take(row, axis=0)
        differences -= candidates.take(column, axis=0)
        distance = euclidean_norms(differences)
        neighbour = candidate_ids[column]
        in_range = is_within_bound(
            distance, neighbour, radius[block][row], last_id[block][row]
        )
        results.append(
            pa.table(
                _select_k_nearest(
                    row[in_range],
                    distance[in_range],
                    neighbour[in_range],
                    ids[block],
                    k,
                )
            )
        )
    return pa.concat_tables(results)


def _merge(k: int, results: pa.Table) -> pa.Table:
    """Merge partial neighbour lists, keeping the ``k`` nearest for each query."""
    results = results.sort_by("id")
    ids, query_idx = np.unique(results["id"].to_numpy(), return_inverse=True)
    row = np.repeat(query_idx, pc.list_value_length(results["neighbours"]).to_numpy())
    return pa.table(
        _select_k_nearest(
            row,
            flatten_column(results, "distances"),
            flatten_column(results, "neighbours"),
            ids,
            k,
        )
    )


def _search_region(
    k: int, candidates: pa.Table, visitors: pa.Table
) -> Iterator[pa.Table]:
    """Search the candidates in each query's ``cells``, yielding a `NEIGHBOURS_SCHEMA` table per chunk of nearby queries."""
    batches = candidates.combine_chunks().to_batches()
    cells = {
        cell: _prune_duplicate_candidates(rows, k)
        for batch in batches
        for cell, rows in split_groups(batch, "cell")
    }
    visitors = visitors.sort_by("cell").combine_chunks()
    queries = visitors.select(["id", "vector", "radius", "last_id"])
    counts = pc.list_value_length(visitors["cells"]).to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    chunk_id = np.cumsum(counts) * k // MAX_BUFFERED_PAIRS
    probes = pa.record_batch(
        {"turn": chunk_id[row], "cell": flatten_column(visitors, "cells"), "row": row}
    )
    local_probes = probes.filter(np.isin(probes["cell"].to_numpy(), list(cells)))
    for _, chunk in split_groups(local_probes, "turn"):
        (batch,) = chunk.to_batches()
        results = [
            _search_cell(k, cells[cell], queries.take(group["row"]))
            for cell, group in split_groups(batch, "cell")
        ]
        yield _merge(k, pa.concat_tables(results))


def _replicate_candidates(k: int, candidates: pa.Table, visitors: pa.Table) -> Columns:
    """Return the candidates matched by remote queries, once per destination ``region`` (the query's ``home``)."""
    candidates = candidates.sort_by("id")
    visitors = visitors.sort_by("id")
    home_regions = visitors["home"].to_numpy().astype(int)
    replica_keys = np.empty(0, int)
    for result in _search_region(k, candidates, visitors):
        home_region = home_regions[
            np.searchsorted(visitors["id"].to_numpy(), result["id"].to_numpy())
        ]
        target_region = np.repeat(
            home_region, pc.list_value_length(result["neighbours"]).to_numpy()
        )
        candidate_idx = np.searchsorted(
            candidates["id"].to_numpy(), flatten_column(result, "neighbours")
        )
        replica_keys = np.union1d(
            replica_keys, target_region * len(candidates) + candidate_idx
        )
    target_region, candidate_idx = np.divmod(replica_keys, len(candidates))
    return {**to_column_dict(candidates.take(candidate_idx)), "region": target_region}


def _search_local_region(
    k: int, candidates: pa.Table, residents: pa.Table
) -> Columns | None:
    results = list(_search_region(k, candidates, residents))
    return to_column_dict(pa.concat_tables(results)) if results else None


def nearest_neighbours(
    points: Measured,
    by: str,
    k: int,
    is_query: Column | None = None,
    is_candidate: Column | None = None,
    slack: float = 0.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest candidates in each query point's group.

    Returns `NEIGHBOURS_SCHEMA` rows with unsorted neighbour ids and distances.

    ``points`` must have ``by``, ``user_address``, a unique ``id`` and a ``vector``. By default every point is both
    a query and a candidate, and is therefore its own neighbour. A positive ``slack`` makes the search approximate:
    fewer cells are searched, and a returned neighbour may be farther than the true one by that fraction.
    """
    is_query, is_candidate = (
        F.lit(True) if condition is None else condition
        for condition in (is_query, is_candidate)
    )
    indexed, boxes = index_points(points, is_candidate, by, cell_rows)
    queries, candidates = (
        indexed.where(condition).select(by, "cell", "id", "vector")
        for condition in (is_query, is_candidate)
    )
    radius_schema = make_schema(queries.df.schema, radius=DOUBLE)
    with_radius = map_cogroups(
        queries,
        candidates.df,
        [by, "cell"],
        partial(_add_initial_radius, k),
        radius_schema,
    )
    plan_schema = make_schema(
        radius_schema, last_id=DOUBLE, region=INT, cells=INTS, other_regions=INTS
    )
    plans = materialize(
        map_with_model(
            with_radius, boxes, by, partial(_plan_cell_searches, k, slack), plan_schema
        )
    )

    keys = [by, "region"]
    query_columns = [*radius_schema.names, "last_id", "cells"]
    regions = measure(
        boxes.df.select(by, F.posexplode("regions").alias("cell", "region"))
    )
    local_candidates = lookup_join(candidates.df, regions, [by, "cell"])
    local_queries = plans.select(*query_columns, "region")
    remote_queries = plans.df.select(
        *query_columns,
        F.col("region").alias("home"),
        F.explode("other_regions").alias("region"),
    )
    if HotKeys(local_queries, keys):
        # A skewed region may send more queries than fit in one task. Their salt buckets then request the same
        # candidates, so deduplicate the result.
        replicas = map_cogroups(
            remote_queries,
            local_candidates,
            keys,
            partial(_replicate_candidates, k),
            make_schema(local_candidates.schema),
        ).distinct()
    else:
        replicas = map_cogroups(
            remote_queries,
            local_candidates,
            keys,
            partial(_replicate_candidates, k),
            make_schema(local_candidates.schema),
            together="home",
        )
    results = map_cogroups(
        local_queries,
        local_candidates.union(replicas),
        keys,
        partial(_search_local_region, k),
        NEIGHBOURS_SCHEMA,
    )
    return results.where(F.size("neighbours") > 0)
