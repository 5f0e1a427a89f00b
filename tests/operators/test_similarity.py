import random
from collections import Counter
from itertools import combinations

import pytest

from caregraph.operators.cooccurrence import count_pairs
from caregraph.operators.edit_distance import find_similar_text_pairs
from caregraph.operators.set_similarity import SETS_PER_TILE, nearest_sets
from tests.exports import create_df
from tests.helpers import to_multiset


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "texts_per_segment"), [(2, 10**6), (2, 4), (2, 0), (1, 4), (3, 4)]
)
def test_find_similar_text_pairs_matches_brute_force(
    spark, max_edits, texts_per_segment
):
    rng = random.Random(8)
    texts = sorted(
        {
            (rng.choice("xxy"), "".join(rng.choices("abé🙂 ", k=rng.randrange(10))))
            for _ in range(350)
        }
    )
    all_pairs = [
        (left_key, left, right, edit_distance(left, right))
        for (left_key, left), (right_key, right) in combinations(texts, 2)
        if left_key == right_key
    ]
    result_df = find_similar_text_pairs(
        create_df(spark, "key, text", texts), ["key"], max_edits, texts_per_segment
    )
    assert to_multiset(result_df) == to_multiset(
        [pair for pair in all_pairs if pair[3] <= max_edits]
    )


@pytest.fixture(scope="module")
def sets() -> dict[str, set[int]]:
    """Return item sets by owner, with skewed item frequencies, many duplicate sets and some very large sets."""
    rng = random.Random(9)
    weights = [1 / (item + 1) for item in range(40)]
    random_sets = {
        f"p{owner}": set(rng.choices(range(40), weights, k=rng.randint(1, 10)))
        for owner in range(300)
    }
    large_sets = {
        f"large{size}": set(rng.sample(range(100), size)) for size in range(20, 100, 2)
    }
    return random_sets | large_sets | {f"twin{owner}": {0, 1, 2} for owner in range(12)}


def create_membership_df(spark, sets: dict[str, set[int]]):
    return create_df(
        spark,
        "owner, item bigint",
        [(owner, item) for owner, items in sets.items() for item in items],
    )


def brute_force_top_neighbours(
    sets: dict[str, set[int]], k: int, threshold: float, min_size: int
) -> list[tuple]:
    sets = {owner: items for owner, items in sets.items() if len(items) >= min_size}
    expected = []
    for owner, owner_items in sets.items():
        ranked = sorted(
            (-len(owner_items & items) / len(owner_items | items), neighbour)
            for neighbour, items in sets.items()
            if neighbour != owner
        )
        expected += [
            (owner, neighbour, rank, -score)
            for rank, (score, neighbour) in enumerate(ranked[:k], start=1)
        ]
    return [row for row in expected if row[3] >= threshold]


@pytest.mark.parametrize(("k", "threshold", "min_size"), [(5, 0.3, 3), (2, 0.5, 1)])
def test_nearest_sets_matches_brute_force(spark, sets, k, threshold, min_size):
    result_df = nearest_sets(create_membership_df(spark, sets), k, threshold, min_size)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_neighbours(sets, k, threshold, min_size)
    )


def test_nearest_sets_is_independent_of_cell_assignment(spark, sets):
    result_df = nearest_sets(
        create_membership_df(spark, sets), 5, 0.3, bands=2, cell_sets=4
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_neighbours(sets, 5, 0.3, 1)
    )


def test_nearest_sets_is_exact_for_highly_overlapping_sets(spark):
    rng = random.Random(10)
    overlapping_sets = {
        f"p{owner}": {*range(30), *rng.sample(range(30, 300), rng.randint(1, 4))}
        for owner in range(1_000)
    }
    assert to_multiset(
        nearest_sets(create_membership_df(spark, overlapping_sets), 5, 0.3)
    ) == to_multiset(brute_force_top_neighbours(overlapping_sets, 5, 0.3, 1))


def test_nearest_sets_breaks_threshold_ties_by_lowest_id_across_tiles(spark):
    tied_sets = {f"p{owner}": {-1, -2, owner} for owner in range(2 * SETS_PER_TILE + 1)}
    assert to_multiset(
        nearest_sets(create_membership_df(spark, tied_sets), 5, 0.5)
    ) == to_multiset(brute_force_top_neighbours(tied_sets, 5, 0.5, 1))


def test_pairs_are_counted_once_per_owner(spark, sets):
    expected = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    duplicated_df = create_membership_df(spark, sets).union(
        create_membership_df(spark, sets)
    )
    assert to_multiset(count_pairs(duplicated_df)) == to_multiset(
        [(*pair, count) for pair, count in expected.items()]
    )
