"""Tests for threshold-based top-k search against a brute-force sort of all scores."""

import math
import operator

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm.top_k import contenders, quantize, top_k_inner_products


def vectors(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<long>")
    return with_conflicting_columns(df).coalesce(3)


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    return [
        (query_id, rank, row_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, row_id) in enumerate(
            sorted(
                (-sum(map(operator.mul, query, v)), i) for i, v in rows if i != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("largest", "slices", "block_size"), [(1, 2, 100), (100, 3, 25), (2**28, 9, 100)]
)
def test_top_k_matches_brute_force(spark, chance, largest, slices, block_size):
    def make_random_vector() -> list[int]:
        return [chance.randint(-largest, largest) for _ in range(7)]

    duplicate_vector = make_random_vector()
    rows = [
        (n, make_random_vector() if n % 3 else duplicate_vector)
        for n in chance.sample(range(-300, 300), 600)
    ]
    result_df = top_k_inner_products(
        vectors(spark, rows[:40]),
        vectors(spark, rows),
        5,
        slices=slices,
        block_size=block_size,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:40], rows, 5))


def test_threshold_keeps_all_candidates_meeting_cutoff_and_prunes_most_others():
    partial_scores = (
        np.random.default_rng(0).normal(0, 100, (2, 10, 5000)).astype(np.int64)
    )
    cutoffs = np.sort(partial_scores.sum(axis=0))[:, -5]
    candidates = set(zip(*contenders(cutoffs, partial_scores)))
    assert candidates >= set(
        zip(*np.nonzero(partial_scores.sum(axis=0) >= cutoffs[:, None]))
    )
    assert len(candidates) < 0.05 * partial_scores[0].size


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (2, [-3]), (3, []), (4, [-1, -1, 9])]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None]), (7, [2**62, 0])]
    )
    queries = valid_rows[:2] + valid_rows[3:4]
    result_df = top_k_inner_products(
        vectors_df.where("NOT vec_id <=> 4"), vectors_df, 5
    )
    assert_same_rows(result_df, brute_force_top_k(queries, valid_rows, 5))


def test_quantize_rounds_down_and_nulls_invalid_components(spark):
    components = [0.5, -0.001, 0.0039, None, math.nan, -math.inf, 1e38]
    df = make_df(spark, [(components,), (None,)], "embedding array<float>")
    actual = df.select(quantize("embedding", 256)).collect()
    assert actual == [([128, -1, 0, None, None, None, None],), (None,)]


def test_handles_empty_input(spark):
    vectors_df = vectors(spark, [(1, [1]), (2, [2])])
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
