"""Test top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caregraph.llm.search import SortedLists, top_k_search
from caregraph.llm.vectors import quantize
from tests.helpers import to_multiset, collect_tuples
from tests.llm.corpora import create_df


def create_vectors_df(spark, rows):
    return create_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(queries, vectors, k, skip_own_id=True):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in vectors
        ]
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in scores
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return to_multiset(results)


@pytest.mark.parametrize(
    ("largest", "skip_own_id"), [(1, True), (1_000, False), (10**9, True)]
)
def test_results_are_exact_with_ties_and_large_scores(spark, largest, skip_own_id):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in rng.sample(range(-900, 900), 400)
    ]
    result_df = top_k_search(
        create_vectors_df(spark, rows[:50]),
        create_vectors_df(spark, rows),
        7,
        skip_own_id,
        90,
        20,
    )
    assert to_multiset(result_df) == brute_force_top_k(rows[:50], rows, 7, skip_own_id)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-3]),
        (6, [1, 1, 9]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (5, [8]),
            (7, None),
            (8, [1, None]),
            (None, [5, 5]),
        ],
    )
    assert to_multiset(
        top_k_search(vectors_df, vectors_df, 10, shard_rows=2)
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_empty_queries_or_vectors_return_no_rows(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df, 3).collect()
        == top_k_search(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_search_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (1_600, 8)).astype(float)
    vectors[[3, 700, 1_500]] = 500
    top_indices, depths = SortedLists(vectors).search(np.ones((1, 8)), 3)
    assert top_indices.tolist() == [[3, 700, 1_500]] and depths.tolist() == [100]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.0001, 0.9999, None, float("nan"), float("inf"), -(2.0**127)]
    embeddings_df = create_df(
        spark, [(components,), (None,)], embedding=pa.list_(pa.float32())
    )
    expected = [512, -1, 1023, None, None, None, -(2**137)]
    assert collect_tuples(embeddings_df.select(quantize("embedding", 1024))) == [
        (expected,),
        (None,),
    ]


def test_large_components_rank_exactly_and_only_int64_overflow_scores_are_null(spark):
    embeddings = [
        [0, 1],
        [2.0**57, 5],
        [0, 2],
        [2.0**57, 6],
        [-(2.0**100), 0],
        [-(2.0**99), 0],
        [1, 1],
    ]
    embeddings_df = create_df(
        spark,
        enumerate(embeddings),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    quantized_rows = [
        (vec_id, [int(1024 * x) for x in embedding])
        for vec_id, embedding in enumerate(embeddings)
    ]
    expected = [
        (*row[:3], row[3] if abs(row[3]) < 2**63 else None)
        for row in brute_force_top_k(quantized_rows, quantized_rows, 5)
    ]
    assert (0, 2, 1, 5_242_880) in expected and (6, 1, 3, None) in expected
    assert to_multiset(
        top_k_search(vectors_df, vectors_df, 5, shard_rows=2)
    ) == to_multiset(expected)
