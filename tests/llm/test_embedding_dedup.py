"""Tests for binary codes and embedding near-duplicate detection, checked against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from caregraph.llm.binary_codes import BinaryCodes
from caregraph.llm.cells import assign_lsh_cells, collision_probability
from caregraph.llm.embedding_dedup import EmbeddingDedup
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import create_df


def create_embeddings_df(spark, rows):
    return create_df(
        spark,
        rows,
        vec_id=pa.int64(),
        label=pa.int32(),
        embedding=pa.list_(pa.float32()),
    )


def generate_unit_vectors(rng, n_rows, dimensions):
    vectors = rng.standard_normal((n_rows, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def rotate_to_cosines(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    orthogonal = generate_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1)[:, None] * vectors
    cosines = np.reshape(cosines, (-1, 1))
    return (
        cosines * vectors
        + np.sqrt(1 - cosines**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def generate_near_duplicate_rows(dimensions):
    """Generate unrelated vectors, pairs on both sides of the threshold, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    unrelated = generate_unit_vectors(rng, 400, dimensions)
    borderline = rotate_to_cosines(rng, unrelated[:200], rng.uniform(0.925, 0.935, 200))
    chain = [
        np.cos(step / 4) * unrelated[300] + np.sin(step / 4) * unrelated[301]
        for step in range(12)
    ]
    cluster = rotate_to_cosines(rng, unrelated[[302] * 150], rng.uniform(0.94, 1, 150))
    vectors = np.vstack(
        [unrelated, borderline, chain, cluster, cluster[[0] * 40], 3 * unrelated[:5]]
    ).astype(np.float32)
    vec_ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, int(rng.random() < 0.15), vector)
        for vec_id, vector in zip(vec_ids, vectors.tolist(), strict=True)
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_cosine_estimates_are_unbiased_over_random_rotations(dimensions):
    basis_vector = np.eye(dimensions)[:1]
    pair = np.vstack(
        [basis_vector, rotate_to_cosines(np.random.default_rng(0), basis_vector, 0.6)]
    )
    codes = [BinaryCodes.of(pair, seed) for seed in range(400)]
    assert np.mean(
        [code.estimators()[0] @ code.queries()[1] for code in codes]
    ) == pytest.approx(0.6, abs=0.012)


def test_lower_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(1)
    vectors = generate_unit_vectors(rng, 50_000, 64)
    codes, near_codes, far_codes = (
        BinaryCodes.of(rows, 0)
        for rows in (vectors, rotate_to_cosines(rng, vectors, 0.93), vectors[::-1])
    )

    def compute_pass_rate(other_codes, miss_probability):
        estimates = (codes.estimators() * other_codes.queries()).sum(axis=1)
        return (estimates >= codes.least_estimates(0.93, miss_probability)).mean()

    assert (
        compute_pass_rate(near_codes, 1e-6) == 1
        and 0.5 < compute_pass_rate(near_codes, 0.5) < 1
    )
    assert compute_pass_rate(far_codes, 1e-6) < 1e-4


@pytest.mark.parametrize(
    ("dimensions", "tile_rows", "sample_rows", "has_bands"),
    [(64, 4_096, 2_048, False), (9, 200, 0, False), (64, 24, 400, True)],
)
def test_groups_match_brute_force_across_tile_band_and_sample_settings(
    spark, dimensions, tile_rows, sample_rows, has_bands
):
    rows = generate_near_duplicate_rows(dimensions)
    dedup = EmbeddingDedup(0.93, tile_rows=tile_rows, sample_rows=sample_rows)
    assert (dedup.banding(600)[1] > 1) == has_bands
    assert to_multiset(dedup.groups(create_embeddings_df(spark, rows))) == to_multiset(
        brute_force.find_cosine_components(rows, 0.93)
    )


@pytest.mark.parametrize("n_rows", [1, 10**4, 10**6, 10**9, 10**12])
def test_banding_bounds_miss_probability_and_cell_size_at_any_scale(n_rows):
    dedup = EmbeddingDedup(0.93)
    n_bits, n_bands = dedup.banding(n_rows)
    assert (
        1 - collision_probability(0.93, n_bits)
    ) ** n_bands <= dedup.miss_probability / 2
    assert n_rows / 2**n_bits < 16 * dedup.tile_rows


@pytest.mark.parametrize(
    ("cosine", "n_bits", "dimensions"),
    [(0.93, 1, 64), (0.93, 7, 64), (0.93, 13, 2), (0.5, 4, 9), (0.999, 10, 3)],
)
def test_collision_probability_matches_or_slightly_underestimates_empirical_rate(
    cosine, n_bits, dimensions
):
    basis_vector = np.eye(dimensions)[:1]
    cells = assign_lsh_cells(
        np.vstack(
            [
                basis_vector,
                rotate_to_cosines(np.random.default_rng(0), basis_vector, cosine),
            ]
        ),
        n_bits,
        10_000,
        seed=1,
    )
    assert 0 <= cells.min() and cells.max() < 2**n_bits
    assert (
        -0.015
        < (cells[0] == cells[1]).mean() - collision_probability(cosine, n_bits)
        < 0.03
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    # The cluster has five billion pairs. The last vector meets the threshold only with the cluster's second half.
    angles_df = spark.range(100_001).selectExpr(
        "id", "if(id < 100000, id / 1e7, acos(0.93) + 0.00499995) AS angle"
    )
    embeddings_df = angles_df.selectExpr(
        "id AS vec_id", "0 AS label", "array(cos(angle), sin(angle)) AS embedding"
    )
    counts_df = (
        EmbeddingDedup(0.93)
        .groups(embeddings_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [(99_999, 0, 50_000), (100_000, 0, 50_000), (50_000, 0, 1)]
    )


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    linked = [
        (1, 0, [1, 2]),
        (1, 0, [1, 2]),
        (2, 0, [1e30, 2e30]),
        (3, 0, [1e-30, 2e-30]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None, 2], [1, nan], [1, inf]]
    singletons = [
        (4, 1, [1, 2]),
        (5, None, [1, 2]),
        (6, None, [0, 1, 2]),
        (7, 0, [1, 2, 0]),
        (3, 0, [-1, -2]),
    ]
    singletons += [
        (10 + index, 0, vector) for index, vector in enumerate(invalid_vectors * 2)
    ] + [(None, 0, [1, 2])]
    expected = [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in linked] + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in singletons
    ]
    assert to_multiset(
        EmbeddingDedup(0.93).groups(create_embeddings_df(spark, linked + singletons))
    ) == to_multiset(expected)


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = create_embeddings_df(
        spark, [(1, 0, [5, 0]), (2, 0, [4, 3]), (3, 0, [4, -3.001])]
    )
    assert to_multiset(EmbeddingDedup(0.8).groups(embeddings_df)) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup(0.93).groups(create_embeddings_df(spark, [])).collect() == []
