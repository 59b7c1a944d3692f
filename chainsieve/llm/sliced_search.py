"""Exact top-k inner product search with a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap over rows that stores one bit of one quantised component. Query scores are computed from the
slices with bitmap adders, 64 rows per instruction, and the top-k rows are selected from the slices of that sum.
Candidates and queries are partitioned into blocks of bounded size, and each pair of blocks is one unit of work.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.session import get_shuffle_partitions
from chainsieve.sources.scratch import materialize

_TOP_K_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_row", "query_id", "vec_id", "score")}
)

# Minimum rows per block when splitting only to increase parallelism.
_MIN_BLOCK_SIZE = 4096

# Queries are batched so that each score slice has about this many 64-bit words, keeping the adders in the CPU cache.
_WORDS_PER_BATCH = 512


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _set_bit_positions(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap indices and row indices of all set bits, ordered by bitmap and then row."""
    bitmap_indices, words = np.nonzero(bitmaps)
    matches, bits = np.nonzero(
        np.unpackbits(
            bitmaps[bitmap_indices, words, None].view(np.uint8),
            axis=1,
            bitorder="little",
        )
    )
    return bitmap_indices[matches], 64 * words[matches] + bits


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders. Return the sum slice and carries; mutates the input."""
    carries = []
    while num_triples := len(bitmaps) // 3:
        first = bitmaps[:num_triples]
        second = bitmaps[num_triples : 2 * num_triples]
        rest = bitmaps[2 * num_triples :]
        partial_sum = first ^ second
        carries.append((first & second) | (partial_sum & rest[:num_triples]))
        rest[:num_triples] ^= partial_sum
        bitmaps = rest
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


class BitSlicedIndex:
    """Bit-sliced index over one block of integer vectors, with rows sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self._lowest = vectors.min(axis=0)
        deltas = (vectors[order] - self._lowest).T
        slices = np.stack(
            [
                _pack_bitmaps((deltas >> bit) & 1)
                for bit in range(int(deltas.max(initial=1)).bit_length())
            ]
        )
        # Negative weights use the complemented slices. The all-zero slice pads sums that have fewer terms.
        self._slices = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )

    def _weighted_sums(
        self, weights: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each query's score slices, least significant first, and the constant offset to add to its scores."""
        bit_depth = len(self._slices)
        dimensions = weights.shape[1]
        slice_indices = np.arange(dimensions) + dimensions * (weights < 0)
        magnitudes = np.abs(weights)
        terms = []
        for shift in range(int(magnitudes.max(initial=1)).bit_length()):
            is_set = (magnitudes >> shift) & 1
            terms.append(
                np.sort(np.where(is_set, slice_indices, 2 * dimensions))[
                    :, : is_set.sum(axis=1).max()
                ].T
            )
        score_slices, carries = [], []
        while len(score_slices) < bit_depth + len(terms) - 1 or carries:
            shifted = (
                (len(score_slices) - shift, term) for shift, term in enumerate(terms)
            )
            addends = [
                self._slices[bit].take(term, axis=0)
                for bit, term in shifted
                if 0 <= bit < bit_depth
            ]
            bit_slice, carries = _carry_save_add(np.concatenate([*addends, *carries]))
            score_slices.append(bit_slice)
        return score_slices, weights @ self._lowest + np.minimum(weights, 0).sum(
            axis=1
        ) * (2**bit_depth - 1)

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k rows per query as (query indices, row ids, scores), excluding the query's own id."""
        score_slices, score_offsets = self._weighted_sums(weights)
        tied = _pack_bitmaps(self.ids != query_ids[:, None])
        selected = np.zeros_like(tied)
        for bit_slice in reversed(score_slices):
            tentative = selected | (tied & bit_slice)
            exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
            selected = np.where(exceeds_k, selected, tentative)
            tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
        # Break ties at the top-k cutoff by filling the remaining slots with the smallest ids.
        remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
        queries, rows = _set_bit_positions(tied)
        in_top_k = (
            np.arange(len(queries)) - np.searchsorted(queries, queries)
            < remaining_slots[queries]
        )
        queries, rows = np.hstack(
            [_set_bit_positions(selected), (queries[in_top_k], rows[in_top_k])]
        )
        scores = np.zeros(len(rows), np.int64)
        for bit_slice in reversed(score_slices):
            scores = 2 * scores + (
                (bit_slice.view(np.int64)[queries, rows // 64] >> (rows % 64)) & 1
            )
        return queries, self.ids[rows], scores + score_offsets[queries]


def _to_matrix(block: pa.Table, dimensions: int) -> np.ndarray:
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _search_block(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    batches = []
    if len(queries) and len(candidates):
        index = BitSlicedIndex(
            candidates["vec_id"].to_numpy(), _to_matrix(candidates, dimensions)
        )
        rows = queries["row"].to_numpy()
        ids = queries["vec_id"].to_numpy()
        weights = _to_matrix(queries, dimensions)
        batch_size = math.ceil(_WORDS_PER_BATCH / math.ceil(len(candidates) / 64))
        for start in range(0, len(queries), batch_size):
            positions, *matches = index.search(
                ids[start : start + batch_size], weights[start : start + batch_size], k
            )
            batches.append(
                pa.record_batch(
                    [rows[start + positions], ids[start + positions], *matches],
                    schema=_TOP_K_SCHEMA,
                )
            )
    return pa.Table.from_batches(batches, _TOP_K_SCHEMA)


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantise the rest to integers. A squared norm below 2**62 ensures scores fit in a long."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    scaled_df = vectors.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = scaled_df.where(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.select(
        "vec_id",
        F.transform("scaled", lambda component: F.floor(component)).alias("vector"),
    )


@dataclass(frozen=True)
class _Side:
    """Materialized vectors for one side of the join. A unique ``row`` key spreads duplicates evenly across blocks."""

    df: DataFrame
    rows: int
    dimensions: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Side":
        materialized = materialize(
            vectors.withColumn("row", F.monotonically_increasing_id())
        )
        return cls(
            materialized.df,
            materialized.rows,
            materialized.df.agg(F.max(F.size("vector"))).first()[0] or 1,
        )

    def dealt(
        self,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        """Hash each row to one block on this side and replicate it for every block on the other side."""
        blocks_df = self.df.withColumn(
            block_col, F.pmod(F.hash("row"), F.lit(num_blocks))
        )
        return blocks_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_values: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised to
    ``floor(scale * x)``, and shorter vectors are zero-padded. Ties are broken by the smaller id, and candidates with
    the query's own id are excluded. ``block_values`` is the approximate maximum number of components per block.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its quantised norm is at least
    2**31. Queries are deduplicated, but duplicate candidates are ranked separately. If either input is empty, the
    result is empty.
    """
    query_side = _Side.of(_quantize_vectors(queries, scale).distinct())
    candidate_side = _Side.of(_quantize_vectors(candidates, scale))
    dimensions = max(query_side.dimensions, candidate_side.dimensions)
    query_blocks = query_side.rows * dimensions // block_values + 1
    min_row_blocks = min(
        get_shuffle_partitions(candidates.sparkSession) // query_blocks,
        candidate_side.rows // _MIN_BLOCK_SIZE,
    )
    row_blocks = max(
        candidate_side.rows * dimensions // block_values + 1, min_row_blocks
    )
    group_keys = ["query_block", "row_block"]
    block_top_k_df = (
        query_side.dealt("query_block", query_blocks, "row_block", row_blocks)
        .groupBy(group_keys)
        .cogroup(
            candidate_side.dealt(
                "row_block", row_blocks, "query_block", query_blocks
            ).groupBy(group_keys)
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, dimensions, k),
            "query_row long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
