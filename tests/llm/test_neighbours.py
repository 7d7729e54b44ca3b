"""Tests for nearest-neighbour search, checked against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest

from policylake.llm import neighbours
from policylake.llm.neighbours import nearest_neighbours


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'x' AS width", "'x' AS score", "'x' AS query_block")


def find_neighbours_brute_force(queries, candidates, k):
    for query_id, query in sorted(queries):
        scored_candidates = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id and len(candidate) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(scored_candidates)[:k], start=1
        ):
            yield query_id, rank, vec_id, pytest.approx(-negated_score, rel=1e-12)


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_search_is_exact_for_ties_varied_norms_and_near_identical_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    scaled_vectors = rng.standard_normal((200, 8)) * rng.lognormal(0, 2, (200, 1))
    similar_vectors = 100 * scaled_vectors[0] + 1e-6 * rng.standard_normal((40, 8))
    rows = list(
        enumerate(
            [
                *scaled_vectors.tolist(),
                *similar_vectors.tolist(),
                *[(9 * scaled_vectors[10]).tolist()] * 100,
            ]
        )
    )
    rows += [(1000, [1.0, 2.0]), (1001, [-3.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [
        *((2000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [1.0, 1.0]),
    ]
    vectors_df = vectors(spark, [*rows, *invalid_rows, *rows[:30]])
    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_rows
    ).collect()
    assert sorted(actual) == list(
        find_neighbours_brute_force([row for row in rows if row[0] % 10 == 0], rows, 5)
    )


def test_score_bounds_prune_most_candidate_pairs():
    embeddings = np.random.default_rng(0).standard_normal((1000, 64))
    block = neighbours.quantise_vectors(
        pa.table({"vec_id": range(1000), "embedding": embeddings.tolist()})
    )
    dot_products = block.codes.astype(float) @ block.codes.T.astype(float)
    query_indices, _ = neighbours.prune_candidate_pairs(
        block, block, dot_products, k=10
    )
    assert (
        10 <= np.bincount(query_indices).min()
        and len(query_indices) < 0.03 * 1000 * 1000
    )


@pytest.mark.parametrize("limit", [{"block_rows": 40}, {"block_components": 40 * 16}])
def test_block_size_is_bounded_with_wide_vectors_hot_key_and_duplicate_rows(
    spark, monkeypatch, limit
):
    original_search_tile = neighbours._search_tile

    def search_tile_with_size_check(query_rows, candidate_rows, k):
        if len(candidate_rows) > 80:
            raise ValueError(f"A block has {len(candidate_rows)} rows.")
        return original_search_tile(query_rows, candidate_rows, k)

    monkeypatch.setattr(neighbours, "_search_tile", search_tile_with_size_check)
    embeddings = np.random.default_rng(1).standard_normal((1200, 16)).tolist()
    rows = [(min(index, 600), vector) for index, vector in enumerate(embeddings)]
    vectors_df = vectors(spark, [*rows, *[rows[7]] * 600])
    actual = nearest_neighbours(
        vectors_df.filter("vec_id < 10"), vectors_df, 3, **limit
    ).collect()
    assert sorted(actual) == list(find_neighbours_brute_force(rows[:10], rows, 3))
