import random

import pytest

from caregraph.operators.merge import (
    INSERT_IF_ABSENT,
    Upsert,
    merge_upserts,
    identity_mapping,
)
from tests.exports import create_df
from tests.helpers import to_multiset, collect_tuples

COLUMNS = {"key": "bigint", "a": "string", "b": "string"}


def apply_upserts_sequentially(table: dict, batches: list) -> dict:
    """Apply batches in order, using each batch's highest-priority row per key, as a reference implementation."""
    table = {key: dict(row) for key, row in table.items()}
    for rows, columns in batches:
        for key in {row["key"] for row in rows} - {None}:
            top_row = max(
                (row for row in rows if row["key"] == key),
                key=lambda row: (row["force"], row["line"]),
            )
            incoming = {name: top_row[name] for name in columns}
            existing = table.get(key, {})
            table[key] = (
                existing | incoming if top_row["force"] else incoming | existing
            )
    return {key: {"a": None, "b": None} | row for key, row in table.items()}


@pytest.mark.parametrize("seed", range(4))
def test_merge_upserts_matches_sequential_upserts(spark, seed):
    choice = random.Random(seed).choice
    values = [None, "x", "y"]
    existing = {
        key: {"a": choice(values), "b": choice(values)} for key in range(0, 60, 2)
    }

    def make_random_row(line: int) -> dict:
        return {
            "key": choice([None, *range(60)]),
            "a": choice(values),
            "b": choice(values),
            "line": line,
            "force": choice([0, 1]),
        }

    batches = [
        ([make_random_row(line) for line in range(40)], choice(["a", "b", "ab"]))
        for _ in range(4)
    ]
    upserts = [
        Upsert(
            create_df(
                spark,
                "key bigint, a, b, line bigint, force bigint",
                [tuple(row.values()) for row in rows],
            ),
            identity_mapping("key", *columns),
            order=["line"],
            overwrites="force = 1",
        )
        for rows, columns in batches
    ]
    existing_df = create_df(
        spark,
        "key bigint, a, b",
        [(key, *row.values()) for key, row in existing.items()],
    )

    expected_changes = [
        (key, *row.values())
        for key, row in apply_upserts_sequentially(existing, batches).items()
        if existing.get(key) != row
    ]
    assert to_multiset(
        merge_upserts(upserts, COLUMNS, ["key"], lambda _: existing_df)
    ) == to_multiset(expected_changes)


def test_insert_if_absent_keeps_first_write(spark):
    upserts = [
        Upsert(
            create_df(spark, "key bigint, a", [(1, value)]),
            identity_mapping("key", "a"),
            overwrites=INSERT_IF_ABSENT,
        )
        for value in ("first", "second")
    ]
    assert collect_tuples(merge_upserts(upserts, COLUMNS, ["key"])) == [
        (1, "first", None)
    ]


def test_older_row_does_not_overwrite_newer_row(spark):
    existing_df = create_df(
        spark, "key bigint, a, b", [(1, "2", "kept"), (2, "2", "replaced")]
    )
    upsert = Upsert(
        create_df(spark, "key bigint, a, b", [(1, "1", "old"), (2, "3", "new")]),
        identity_mapping(*COLUMNS),
    )
    assert collect_tuples(
        merge_upserts([upsert], COLUMNS, ["key"], lambda _: existing_df, newer_by=["a"])
    ) == [(2, "3", "new")]
