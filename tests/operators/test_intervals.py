import random

import pytest

from caregraph.functions.times import MAX_EPOCH_SECONDS
from caregraph.operators.intervals import merge_intervals, with_covering_aggregates
from caregraph.operators.ordered import max_of, min_of
from tests.exports import create_df
from tests.helpers import to_multiset


@pytest.mark.parametrize(("max_gap", "slice_rows"), [(0, 8), (3, 8), (3, 10**9)])
def test_merge_intervals_matches_sequential_merge(spark, max_gap, slice_rows):
    rng = random.Random(max_gap)
    starts = [(rng.choice("aaaab"), rng.randrange(-500, 2500)) for _ in range(300)]
    intervals = sorted(
        {
            (key, start, start + rng.choice([0, 1, 2, 4, 9] * 10 + [200]))
            for key, start in starts
        }
    )

    expected = []
    for key, start, stop in intervals:
        last = expected[-1] if expected and expected[-1][0] == key else None
        if last and start <= last[2] + max_gap:
            expected[-1] = (key, last[1], max(last[2], stop), last[3] + 2, last[4])
        else:
            expected.append((key, start, stop, 2, start - last[2] if last else None))

    df = create_df(
        spark,
        "key, start bigint, stop bigint, weight bigint",
        [(*interval, 2) for interval in intervals],
    )
    assert to_multiset(
        merge_intervals(df, ["key"], max_gap, slice_rows)
    ) == to_multiset(expected)


@pytest.mark.parametrize("direct_join_intervals", [0, 40, 10**6])
def test_covering_aggregates_match_brute_force(spark, direct_join_intervals):
    rng = random.Random(3)
    intervals = [
        ("few", -2_000_000_000, MAX_EPOCH_SECONDS, 500),
        ("many", 1_700_000_900, MAX_EPOCH_SECONDS, 501),
        (None, 0, MAX_EPOCH_SECONDS, 502),
    ]
    for value in range(150):
        start = rng.choice([-300, 1_700_000_000]) + rng.randrange(1000)
        key = "many" if value % 8 else "few"
        intervals.append(
            (key, start, start + rng.choice([-3, 0, 1, 15, 16, 17, 40, 300]), value)
        )
    boundaries = [
        bound + offset
        for _, start, stop, _ in intervals
        for bound in (start, stop)
        for offset in (-1, 0)
    ]
    points = [
        (key, at) for key in ("many", "few", "none", None) for at in [None, *boundaries]
    ]

    expected = []
    for key, at in set(points):
        is_valid = key is not None and at is not None
        covering_values = [
            value
            for interval_key, start, stop, value in intervals
            if is_valid and interval_key == key and start <= at < stop
        ]
        expected.append(
            (
                key,
                at,
                min(covering_values, default=None),
                max(covering_values, default=None),
            )
        )

    result_df = with_covering_aggregates(
        create_df(spark, "key, at bigint", points),
        create_df(spark, "key, start bigint, stop bigint, value bigint", intervals),
        ["key"],
        direct_join_intervals,
        least=min_of("value"),
        greatest=max_of("value"),
    )
    assert to_multiset(result_df) == to_multiset(expected)
