"""Local outlier factor (LOF) scoring (Breunig, Kriegel, Ng and Sander, SIGMOD 2000).

Nearby points share most of their neighbours, so neighbourhoods are processed in blocks of nearby points. Each
neighbour's attributes are joined once per block instead of once per (point, neighbour) pair.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from chainsieve.operators.detection.cells import euclidean_norms
from chainsieve.operators.detection.models import (
    Columns,
    to_column_dict,
    flatten_column,
    repartition_and_group,
    to_matrix,
    to_list_array,
    to_table,
)
from chainsieve.operators.detection.neighbours import nearest_neighbours
from chainsieve.operators.detection.quantiles import (
    CONTAMINATION,
    label_outliers,
    thresholds,
)
from chainsieve.operators.joins import assign_ordered_ids, salted_join
from chainsieve.schemas import DOUBLE, LONG, LONGS, make_schema
from chainsieve.sources.scratch import Measured, materialize

# Neighbourhood size, and a floor on the mean reachability distance that keeps the density of duplicate points finite.
NUM_NEIGHBOURS = 100
MIN_REACHABILITY_DISTANCE = 1e-10

# Settings for approximate LOF, which keep about 97% of scores within 10% of their exact value.
APPROXIMATE_SLACK = 0.5
APPROXIMATE_STRIDE = 4

# Scores within floating-point error of the threshold are not outliers.
THRESHOLD_MARGIN = 1.000001

# Maximum number of (point, neighbour) pairs per block and per batch of distance computations.
BLOCK_PAIRS = 1_000_000
PAIRS_PER_BATCH = 20_000

# A block's ``members`` are the ids of its points and their neighbours, spread across the block's rows. ``places``
# encodes a point's neighbours as indices into the sorted member ids, which typically takes two bytes per neighbour.
BLOCKS_SCHEMA = make_schema(
    block=LONG,
    id=LONG,
    k_distance=DOUBLE,
    members=LONGS,
    places=BinaryType(),
    weights=BinaryType(),
)


def weighted_neighbourhoods(
    points: Measured, by: str, k: int, slack: float = 0.0, stride: int = 1
) -> DataFrame:
    """Return each point's ``k_distance`` and a weighted sample of its ``k`` nearest ``neighbours``, excluding itself.

    Neighbours are sorted by ``distances`` and split into buckets of ``stride``. Each bucket is represented by its
    middle neighbour, and ``weights`` holds the bucket sizes. Neighbours tied at the k-distance form one bucket,
    because that is where large sets of duplicate points fall, whose density far exceeds all others. Sampling is
    skipped if ``stride`` is 1, or if the neighbourhood covers the rest of the group, in which case LOF scores differ
    by less than the sampling error.
    """
    # Fetch k + 2 neighbours: one is the point itself, and the extra one shows whether the group has more points.
    sorted_neighbours = nearest_neighbours(points, by, k + 2, slack=slack).selectExpr(
        "id",
        "filter(sort_array(arrays_zip(distances, neighbours)), other -> other.neighbours != id) AS others",
    )
    with_k_distance = sorted_neighbours.withColumn(
        "k_distance", F.array_max(F.slice("others.distances", 1, k))
    )
    first_tie_index = "int(array_position(others.distances, k_distance)) - 1"
    strided_edges = f"array_union(sequence(0, {first_tie_index}, {stride}), array({first_tie_index}, {k}))"
    bucket_edges = f"if({stride} > 1 AND size(others) > {k}, {strided_edges}, sequence(0, least(size(others), {k})))"
    sampled_neighbours = with_k_distance.withColumn(
        "edges", F.expr(bucket_edges)
    ).selectExpr(
        "id",
        "k_distance",
        f"transform(slice(edges, 2, {k}), (stop, i) -> others[int((edges[i] + stop) div 2)]) AS members",
        f"transform(slice(edges, 2, {k}), (stop, i) -> stop - edges[i]) AS weights",
    )
    return sampled_neighbours.select(
        "id", "k_distance", "members.neighbours", "members.distances", "weights"
    )


def _pack_integers(values: np.ndarray, counts: np.ndarray, max_value: int) -> pa.Array:
    """Pack ``counts[i]`` values into row i of a binary column, using the smallest dtype that holds ``max_value``."""
    rows = np.split(
        values.astype(np.min_scalar_type(max_value)), np.cumsum(counts)[:-1]
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_integers(
    column: pa.ChunkedArray, max_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `_pack_integers` into its values and per-row counts."""
    dtype = np.min_scalar_type(max_value)
    return (
        np.frombuffer(b"".join(column.to_pylist()), dtype),
        pc.binary_length(column).to_numpy() // dtype.itemsize,
    )


def _encode_block(k: int, neighbourhoods: pa.Table) -> Columns:
    ids = neighbourhoods["id"].to_numpy()
    counts = pc.list_value_length(neighbourhoods["neighbours"]).to_numpy()
    member_ids, member_indices = np.unique(
        np.concatenate([ids, flatten_column(neighbourhoods, "neighbours")]),
        return_inverse=True,
    )
    return {
        **to_column_dict(neighbourhoods),
        "block": np.full(len(ids), ids[0]),
        "members": to_list_array(
            member_ids, np.bincount(np.arange(len(member_ids)) % len(ids))
        ),
        "places": _pack_integers(member_indices[len(ids) :], counts, len(member_ids)),
        "weights": _pack_integers(flatten_column(neighbourhoods, "weights"), counts, k),
    }


def _split_into_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode consecutive neighbourhoods as `BLOCKS_SCHEMA` blocks, dropping points with no neighbours.

    The search returns neighbourhoods cell by cell, so consecutive rows are nearby points.
    """
    schema = to_arrow_schema(BLOCKS_SCHEMA)
    rows_per_block = max(1, BLOCK_PAIRS // max(k, 1))
    for batch in batches:
        rows = pa.table(batch).filter(batch["k_distance"].is_valid())
        for start in range(0, len(rows), rows_per_block):
            yield from to_table(
                _encode_block(k, rows.slice(start, rows_per_block)), schema
            ).to_batches()


class _NeighbourhoodBlock:
    """One block's neighbourhoods, decoded into pairs of a point's ``row`` and a ``neighbour`` index into ``members``."""

    def __init__(self, k: int, rows: pa.Table, members: pa.Table):
        self.members = members.sort_by("id")
        self.own_place = np.searchsorted(
            self.members["id"].to_numpy(), rows["id"].to_numpy()
        )
        self.neighbour, counts = _unpack_integers(rows["places"], len(members))
        self.weight, _ = _unpack_integers(rows["weights"], k)
        self.row = np.repeat(np.arange(len(rows)), counts)

    def _means(self, pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.weight * pair_values) / np.bincount(
            self.row, self.weight
        )

    def densities(self) -> np.ndarray:
        """Compute local reachability densities from the members' ``vector`` and ``k_distance``.

        Distances are recomputed because that is cheaper than shuffling them.
        """
        vectors = to_matrix(self.members)
        reachability = self.members["k_distance"].to_numpy()[self.neighbour]
        for start in range(0, len(reachability), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            differences = vectors.take(self.own_place[self.row[batch]], axis=0)
            differences -= vectors.take(self.neighbour[batch], axis=0)
            reachability[batch] = np.maximum(
                reachability[batch], euclidean_norms(differences)
            )
        return 1 / (self._means(reachability) + MIN_REACHABILITY_DISTANCE)

    def factors(self) -> np.ndarray:
        """Compute local outlier factors from the members' ``density``."""
        density = self.members["density"].to_numpy()
        return self._means(density[self.neighbour]) / density[self.own_place]


def _compute_point_metric(
    blocks: DataFrame,
    attributes: DataFrame,
    k: int,
    output_col: str,
    metric_fn: Callable[[_NeighbourhoodBlock], np.ndarray],
) -> DataFrame:
    """Join ``attributes`` to each block's members and apply ``metric_fn``, returning ``id`` and ``output_col``."""

    def compute_block_metric(rows: pa.Table, members: pa.Table) -> pa.Table:
        return pa.table(
            {
                "id": rows["id"],
                output_col: metric_fn(_NeighbourhoodBlock(k, rows, members)),
            }
        )

    block_members = salted_join(
        blocks.select("block", F.explode("members").alias("id")), attributes, ["id"]
    )
    neighbourhoods = repartition_and_group(
        blocks.select("block", "id", "places", "weights"), "block"
    )
    return neighbourhoods.cogroup(
        repartition_and_group(block_members, "block")
    ).applyInArrow(compute_block_metric, make_schema(id=LONG, **{output_col: DOUBLE}))


def local_outlier_factors(
    z_scores: DataFrame,
    by: str = "chain",
    k: int = NUM_NEIGHBOURS,
    slack: float = 0.0,
    stride: int = 1,
    keep: Sequence[str] = ("user_address",),
) -> DataFrame:
    """Compute each address's ``lof``: its ``k`` nearest neighbours' mean density over its own, or 1 if it has none.

    Two parameters trade accuracy for speed. ``slack`` above 0 prunes the search (see `nearest_neighbours`).
    ``stride`` above 1 subsamples the pairs used in the density and LOF passes (see `weighted_neighbourhoods`).
    The result contains ``by``, the input columns listed in ``keep``, and ``lof``.
    """
    points = assign_ordered_ids(
        z_scores.select(*dict.fromkeys([by, "user_address", "vector", *keep])),
        by,
        "user_address",
    )
    search_points = points.select(by, "user_address", "vector", "id")
    neighbourhoods = weighted_neighbourhoods(search_points, by, k, slack, stride).drop(
        "distances"
    )
    blocks = materialize(
        neighbourhoods.mapInArrow(partial(_split_into_blocks, k), BLOCKS_SCHEMA)
    ).df

    point_attributes = points.df.select("id", "vector").join(
        blocks.select("id", "k_distance"), "id"
    )
    # Densities are not materialized, so both passes stay in one query plan and reuse the same shuffle of the blocks.
    densities = _compute_point_metric(
        blocks, point_attributes, k, "density", _NeighbourhoodBlock.densities
    )
    lof_scores = _compute_point_metric(
        blocks, densities, k, "lof", _NeighbourhoodBlock.factors
    )
    return points.df.join(lof_scores, "id", "left").select(
        by, *keep, F.expr("coalesce(lof, 1) AS lof")
    )


def label_by_density(
    lof_scores: DataFrame, by: str = "chain", contamination: float = CONTAMINATION
) -> DataFrame:
    """Add a ``label`` column that flags the top ``contamination`` fraction of each group by ``lof``."""
    materialized_scores = materialize(lof_scores)
    group_thresholds = thresholds(materialized_scores, by, "lof", contamination)
    return label_outliers(
        materialized_scores.df, group_thresholds, by, "lof", THRESHOLD_MARGIN
    ).drop("threshold")
