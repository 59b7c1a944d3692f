import math

import numpy as np
import pytest

from chainsieve.llm.sliced_search import BitSlicedIndex, top_inner_products
from tests.llm.support import sort_rows, with_conflicting_columns
from tests.support import create_df, get_physical_plan


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>").repartition(3)
    )


def brute_force_top_k(query_id, query, ids, matrix, k):
    ranked = sorted(
        (-int(score), int(vec_id))
        for score, vec_id in zip(matrix @ query, ids)
        if vec_id != query_id
    )
    return [
        (int(query_id), rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
    ]


@pytest.mark.parametrize(
    "rows, dimensions, largest",
    [(1, 1, 5), (64, 3, 0), (65, 4, 1), (300, 17, 600), (90, 2, 2**30)],
)
def test_index_search_matches_brute_force(rows, dimensions, largest):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows)
    matrix = rng.integers(-largest, largest + 1, (rows, dimensions))
    actual = zip(*BitSlicedIndex(ids, matrix).search(ids[:20], matrix[:20], 7))
    expected = [
        row
        for query_id, query in zip(ids[:20], matrix)
        for row in brute_force_top_k(query_id, query, ids, matrix, 7)
    ]
    assert sorted(
        (ids[query_index], vec_id, score) for query_index, vec_id, score in actual
    ) == sorted((q, i, s) for q, _, i, s in expected)


def test_top_k_with_many_blocks_and_duplicate_vectors(spark):
    embeddings = np.random.default_rng(0).normal(size=(240, 6)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    matrix = np.floor(embeddings.astype(float) * 1024).astype(int)
    embeddings_df = create_embeddings_df(spark, enumerate(embeddings.tolist()))
    result_df = top_inner_products(
        embeddings_df.where("vec_id % 2 = 0"), embeddings_df, block_values=300
    )
    expected = [
        row
        for query_id in range(0, 240, 2)
        for row in brute_force_top_k(query_id, matrix[query_id], range(240), matrix, 10)
    ]
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)
    assert sort_rows(result_df) == sort_rows(expected)


def test_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [
            *invalid_rows,
            *[(0, [1.0, -0.5])] * 2,
            (6, []),
            (7, [2.0]),
            *[(8, [-0.1, 1.0, 9.0])] * 2,
        ],
    )
    result_df = top_inner_products(
        embeddings_df.where("vec_id < 6"), embeddings_df, scale=2
    )
    assert sort_rows(result_df) == [
        (0, 1, 7, 8),
        (0, 2, 6, 0),
        (0, 3, 8, -4),
        (0, 4, 8, -4),
    ]


def test_empty_tables(spark):
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    empty_df = create_embeddings_df(spark, [])
    assert (
        top_inner_products(single_row_df, empty_df).collect()
        == top_inner_products(empty_df, single_row_df).collect()
        == []
    )
    assert top_inner_products(single_row_df, single_row_df).collect() == []
