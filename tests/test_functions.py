from datetime import date

import pytest
from pyspark.sql import functions as F

from caregraph.functions import cleaning, numbers, text
from caregraph.functions.states import STATE_NAMES
from caregraph.operators.reshape import (
    columns_matching,
    tagged_union,
    unpivot_groups,
    unpivot_values,
)
from tests.exports import create_df, utc
from tests.helpers import to_multiset, collect_tuples


def test_state_names_has_fifty_states():
    assert len(set(STATE_NAMES.values())) == 50


def test_clean_fills_nulls_by_type_except_dates(spark):
    df = create_df(
        spark,
        "name, state, n bigint, cost double, day date, at timestamp",
        [(None,) * 6],
    )
    cleaned_df = cleaning.clean(df, amounts=["cost"], keep_null=["state"])
    assert collect_tuples(cleaned_df) == [("UNKNOWN", None, -999, 0.0, None, None)]
    assert collect_tuples(cleaning.fill_timestamps(cleaned_df).select("day", "at")) == [
        (None, utc("1900-01-01"))
    ]


def test_unpivots_values_and_groups(spark):
    df = create_df(spark, "id, code1, code2, code_note", [("a", "x", None, "n")])
    assert columns_matching(df, r"CODE\d+") == ["code1", "code2"]
    assert collect_tuples(unpivot_values(df, ["id"], ["code1", "code2"], "code")) == [
        ("a", "x")
    ]
    groups = [(F.lit(1), "code1"), (F.lit(2), "code2")]
    assert collect_tuples(unpivot_groups(df, ["id"], groups, ["slot", "code"])) == [
        ("a", 1, "x"),
        ("a", 2, None),
    ]


def test_tagged_union_matches_columns_by_name(spark):
    dfs_by_tag = {
        "one": create_df(spark, "a, b", [("1", "2")]),
        "two": create_df(spark, "b", [("3",)]),
    }
    assert to_multiset(tagged_union(dfs_by_tag, "origin")) == to_multiset(
        [("one", "1", "2"), ("two", None, "3")]
    )
