import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from caregraph.operators import ordered
from caregraph.operators.ordered import (
    max_of,
    min_of,
    with_row_number,
    ordered_groups,
    sum_of,
)
from caregraph.session import changed_settings
from tests.exports import create_df
from tests.helpers import to_multiset, collect_tuples


@pytest.fixture(scope="module")
def events():
    """Return skewed events with one hot key and many small groups. About half the timestamps are null."""
    rng = random.Random(7)
    return [
        (
            "hot" if rng.random() < 0.7 else f"small{rng.randrange(80)}",
            rng.choice([None, rng.randrange(50)]),
            serial,
            rng.choice([None, None, rng.randrange(-9, 99)]),
        )
        for serial in range(900)
    ]


def compute_running_totals(events: list[tuple]) -> list[tuple]:
    sorted_events = sorted(
        events, key=lambda event: (event[0], event[1] is not None, event[1], event[2])
    )
    expected = []
    for _, group in groupby(sorted_events, key=lambda event: event[0]):
        preceding = []
        for event in group:
            expected.append(
                (
                    *event,
                    *(
                        (sum(preceding), min(preceding), max(preceding))
                        if preceding
                        else (None, None, None)
                    ),
                )
            )
            preceding += [event[3]] if event[3] is not None else []
    return expected


@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(1, 16383), (16, 16383), (2, 7), (10**9, 16383)]
)
def test_running_totals_are_independent_of_slice_size(
    spark, monkeypatch, events, slice_rows, max_cuts
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    df = create_df(spark, "owner, at bigint, serial bigint, value bigint", events)
    groups = ordered_groups(df, ["owner"], ["at", "serial"], slice_rows)
    assert groups.is_sliced == (slice_rows < 10**9)
    totals = groups.with_preceding(
        total=sum_of("value"), least=min_of("value"), greatest=max_of("value")
    )
    assert to_multiset(totals.rows()) == to_multiset(compute_running_totals(events))


def test_with_row_number_distributes_hot_key_across_tasks(spark):
    df = spark.range(200_000).withColumn("owner", F.lit("hot"))
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, ["owner"], ["id"], "seq").withColumn(
            "task", F.spark_partition_id()
        )
        task_stats = collect_tuples(
            numbered_df.groupBy("task").agg(
                F.count("*"), F.bool_and(F.col("seq") == F.col("id") + 1)
            )
        )
    assert all(is_correct and n_rows < 50_000 for _, n_rows, is_correct in task_stats)
