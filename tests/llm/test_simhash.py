"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from caregraph.llm.pigeonhole import (
    allocate_thresholds,
    choose_part_count,
    group_correlated_bits,
    find_hamming_components,
    plan_search,
)
from caregraph.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def create_fingerprints_df(spark, fingerprints):
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed})).coalesce(3)


def generate_fingerprint_chain(rng, fingerprint, n_steps, bits=range(64)):
    """Yield fingerprints that each differ from the previous one by one to five bits."""
    for _ in range(n_steps):
        fingerprint ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        yield fingerprint


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    originals = [generate_text(rng, 900) for _ in range(8)]
    near_duplicates = [
        f"{text.upper()} {generate_text(rng, n_words)}"
        for text in originals
        for n_words in (0, 1, 3, 9)
    ]
    return [
        *make_edge_case_documents(),
        *enumerate(originals + near_duplicates + originals[:1] * 300, start=1_000),
        (None, originals[1]),
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_fingerprints_match_brute_force(spark, width):
    actual = collect_tuples(
        documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
            simhash_fingerprint("text", width)
        )
    )
    assert [fingerprint % 2**64 for (fingerprint,) in actual] == [
        brute_force.simhash(text, width) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("max_distance", "n_parts", "tile_rows"),
    [(3, 4, 16), (3, 3, 4096), (3, 2, 50), (4, None, 64)],
)
def test_groups_are_exact_for_any_search_plan(spark, max_distance, n_parts, tile_rows):
    rng = random.Random(max_distance)
    starts = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        value for start in starts for value in generate_fingerprint_chain(rng, start, 6)
    }
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        value
        for _ in range(200)
        for value in generate_fingerprint_chain(rng, cluster_center, 3, range(0, 64, 3))
    } | {0}

    groups = defaultdict(set)
    fingerprints_df = create_fingerprints_df(spark, fingerprints)
    for value, component in collect_tuples(
        find_hamming_components(fingerprints_df, max_distance, n_parts, tile_rows)
    ):
        groups[component].add(value % 2**64)
    assert set(map(frozenset, groups.values())) == brute_force.hamming_groups(
        fingerprints, max_distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds, min_costs = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row in range(40):
        total_costs = {
            allocation: sum(costs[part, allocation[part] + 1, row] for part in range(3))
            for allocation in valid_allocations
        }
        assert tuple(thresholds[:, row]) == min(total_costs, key=total_costs.get)
        assert min_costs[row] == pytest.approx(min(total_costs.values()))


def test_correlated_bits_are_grouped_into_same_part():
    rng = np.random.default_rng(0)
    signs = np.tile(rng.choice([-1.0, 1.0], (500, 4)), 16) * rng.choice(
        [-1, 1], (500, 64), p=[0.1, 0.9]
    )
    assert sorted(group_correlated_bits(signs.T @ signs, 4)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_skewed_fingerprints_skip_shared_parts_while_uniform_ones_probe_all(spark):
    rng = np.random.default_rng(0)
    skewed = np.arange(40_000, dtype=np.uint64) << 20
    uniform = rng.integers(0, 2**64, 2_000, np.uint64)
    plan = plan_search(
        create_fingerprints_df(spark, [*skewed, *uniform]), max_distance=3
    )
    assert (np.sort(plan.thresholds(skewed), axis=0).T == [-1, -1, 1, 1]).all()
    assert (plan.thresholds(uniform) == 0).all(axis=0).mean() > 0.95


def test_part_count_decreases_with_corpus_size():
    assert [
        choose_part_count(n_fingerprints, 3)
        for n_fingerprints in (0, 10**6, 10**8, 10**11)
    ] == [4, 4, 3, 2]


def test_each_row_is_assigned_min_doc_id_of_its_group(spark, corpus):
    actual = collect_tuples(find_near_duplicate_groups(documents(spark, corpus)))
    assert to_multiset(
        [
            (doc_id, fingerprint % 2**64, min_doc_id)
            for doc_id, fingerprint, min_doc_id in actual
        ]
    ) == to_multiset(brute_force.find_near_duplicates(corpus))


def test_deduplication_keeps_one_unmodified_row_per_group(spark, corpus):
    docs_df = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = collect_tuples(deduplicated_df)
    groups = brute_force.hamming_groups(
        (brute_force.simhash(text) for text in {text for _, text in corpus}), 3
    )
    retained_fingerprints = {brute_force.simhash(row[1]) for row in rows}
    assert deduplicated_df.columns == docs_df.columns and not to_multiset(
        rows
    ) - to_multiset(docs_df)
    assert len(rows) == len(groups) and all(
        group & retained_fingerprints for group in groups
    )
    assert {row[0] for row in rows} == {
        min_doc_id for _, _, min_doc_id in brute_force.find_near_duplicates(corpus)
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
