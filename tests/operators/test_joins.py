import pytest
from pyspark.sql import functions as F

from caregraph.operators.joins import (
    fan_out,
    semi_join,
    anti_join,
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
)
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import nest_children
from caregraph.session import changed_settings
from caregraph.workspace import materialize
from tests.exports import create_df
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    collect_tuples,
    count_shuffled_rows,
)

# Disable broadcast joins and lower the AQE thresholds so a few megabytes behave like a large table.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, capsys, how
):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id % 1000, 0) AS key", "id AS value"
    )
    with changed_settings(spark, SKEW_JOIN_SETTINGS):
        counts_df = df.groupBy("key").count().filter("count > 1")
        totals_df = (
            lookup_join(df, counts_df, "key", how)
            .groupBy("key")
            .agg(F.sum("value").alias("total"), F.expr("max(hash(*))"))
        )
        assert sum(row.total for row in totals_df.collect()) == sum(range(100_000))
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_semi_join_and_anti_join_are_complementary(spark):
    df = create_df(spark, "ref", [("a",), ("a",), ("b",), (None,)])
    keys_df = create_df(spark, "id", [("a",), ("a",), (None,)])
    assert to_multiset(semi_join(df, "ref", keys_df)) == to_multiset([("a",), ("a",)])
    assert to_multiset(anti_join(df, "ref", keys_df)) == to_multiset([("b",), (None,)])


def test_bloom_semi_join_filters_most_unmatched_rows_before_shuffle(spark):
    df = materialize(
        spark.range(200_000).selectExpr("md5(string(id div 2)) AS key", "id"), "rows"
    )
    keys_df = materialize(
        spark.range(0, 100_000, 20).selectExpr("md5(string(id)) AS key"), "keys"
    )
    bloom_settings = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1m"
    }
    with changed_settings(spark, SKEW_JOIN_SETTINGS | bloom_settings):
        baseline_df = semi_join(df, "key", keys_df)
        bloom_df = bloom_semi_join(df, "key", keys_df)
        assert "might_contain" in get_physical_plan(bloom_df) and to_multiset(
            bloom_df
        ) == to_multiset(baseline_df)
        assert (
            count_shuffled_rows(bloom_df)
            < 16_000
            < 200_000
            < count_shuffled_rows(baseline_df)
        )


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(2_000_000)
    keys_df = spark.range(0, 2_000_000, 2)
    unmatched_df, candidates_df = split_by_bloom_filter(df, [(F.col("id"), keys_df)])
    assert unmatched_df.filter("id % 2 = 0").isEmpty()
    assert (
        1_000_000
        < candidates_df.count()
        == 2_000_000 - unmatched_df.count()
        < 1_020_000
    )


def test_salted_join_returns_each_match_once(spark):
    left = [(key, i) for i in range(50) for key in ("hot", f"own{i}", None)]
    right = [*(("hot", i) for i in range(7)), ("own3", 0), (None, 0)]
    joined_df = fan_out(
        create_df(spark, "key, one bigint", left),
        create_df(spark, "key, other bigint", right),
        ["key"],
    )
    assert to_multiset(joined_df) == to_multiset(
        [
            (key, left_value, right_value)
            for key, left_value in left
            for right_key, right_value in right
            if key and key == right_key
        ]
    )


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert to_multiset(top_df) == to_multiset(
        [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)]
    )
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_nest_children_returns_one_record_per_parent_regardless_of_child_count(spark):
    parents_df = create_df(spark, "key", [("large",), ("small",), ("childless",)])
    children = [
        *(("large", -i) for i in range(6_000)),
        ("large", 0),
        ("small", 2),
        ("small", 1),
        ("x", 1),
    ]
    records = collect_tuples(
        nest_children(
            parents_df, create_df(spark, "key, n bigint", children), "key", "items"
        ).select("key", "items.n")
    )
    assert sorted(records) == [
        ("childless", []),
        ("large", list(range(-5_999, 1))),
        ("small", [1, 2]),
    ]
