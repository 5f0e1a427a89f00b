import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caregraph.session import changed_settings
from caregraph.sources.buckets import (
    DEFAULT_BUCKET_BYTES,
    BUCKET_BYTES_SETTING,
    spark_bucket_id,
)
from caregraph.sources.tables import (
    KeyedTable,
    publish,
    read_published,
    superseded_folders,
)
from tests.exports import create_df
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    collect_tuples,
    count_scanned_rows,
    count_shuffled_rows,
)

SCHEMA_DDL = "key bigint, value"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "a table"),
        {"key": "bigint", "value": "string"},
        ["key"],
        compact_after=3,
    )


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    assert table.read().isEmpty()
    assert table.last_tag() is None


@pytest.mark.parametrize("min_buckets", [1, 4])
def test_table_matches_dict_across_upserts_deletes_and_compaction(
    spark, table, min_buckets
):
    table, rng, expected = replace(table, min_buckets=min_buckets), random.Random(2), {}
    for step in range(6):
        keys = rng.sample(range(12), 7)
        upserts, deleted_keys = {
            key: rng.choice([None, f"step{step}"]) for key in keys[:5]
        }, keys[5:]
        table.put(
            create_df(spark, SCHEMA_DDL, list(upserts.items())),
            remove=create_df(spark, "key bigint", [(key,) for key in deleted_keys]),
            tag=f"step{step}",
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert to_multiset(table.read()) == to_multiset(list(expected.items()))
        assert table.last_tag() == f"step{step}"

    keys_df = create_df(spark, "key bigint", [(key,) for key in (0, 1, 1, 2, 3, 4, 99)])
    assert to_multiset(table.read_keys(keys_df)) == to_multiset(
        [(key, value) for key, value in expected.items() if key < 5]
    )
    assert to_multiset(table.missing_keys(keys_df)) == to_multiset(
        [(key,) for key in (0, 1, 2, 3, 4, 99) if key not in expected]
    )
    for key in (*upserts, *deleted_keys):
        assert collect_tuples(table.read_one(F.lit(key))) == (
            [(key, expected[key])] if key in expected else []
        )
    assert len(superseded_folders(spark, table.path)) == 4
    assert not spark.catalog.listTables(pattern="caregraph*")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.put(create_df(spark, SCHEMA_DDL, [(1, "kept")]))
    with pytest.raises(PySparkException):
        table.put(
            spark.range(2).select(
                F.col("id").alias("key"),
                F.raise_error("lost").cast("string").alias("value"),
            )
        )
    assert collect_tuples(table.read()) == [(1, "kept")]


def test_files_without_success_marker_are_ignored(spark, table, tmp_path):
    table.put(create_df(spark, SCHEMA_DDL, [(1, "kept")]))
    table.put(create_df(spark, SCHEMA_DDL, [(1, "half written")]))
    next(tmp_path.glob("*/*-changes-*/_SUCCESS")).unlink()
    table.put(create_df(spark, SCHEMA_DDL, [(2, "new")]))
    assert to_multiset(table.read()) == to_multiset([(1, "kept"), (2, "new")])


def test_each_partition_value_gets_distinct_directory(spark, tmp_path):
    common_prefix_values = ["Классификатор A", "Классификатор B", "x" * 400, "x" * 401]
    rows = list(
        enumerate(
            [
                "LOINC",
                "",
                "a/b=c é",
                "007",
                "a b",
                "a+b",
                "Я" * 16,
                *common_prefix_values,
            ]
        )
    )
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "bigint", "value": "string"},
        ["key"],
        folder_by="value",
    )
    table.put(create_df(spark, SCHEMA_DDL, rows))
    assert to_multiset(table.read()) == to_multiset(rows)
    assert list(tmp_path.glob("*/by_value=LOINC"))
    assert len(list(tmp_path.glob("*/by_value=*"))) == len(rows)


def create_hashed_key_df(spark, start: int, stop: int, value: str = ""):
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", f"'{value}' AS value"
    )


def create_large_table(spark, path: Path, bucket_bytes: int) -> KeyedTable:
    """Create a table with 400,000 rows (about 13 MB) and apply a few small updates."""
    table = KeyedTable(
        spark, str(path), {"key": "string", "value": "string"}, ["key"], compact_after=2
    )
    with changed_settings(spark, {BUCKET_BYTES_SETTING: str(bucket_bytes)}):
        table.put(create_hashed_key_df(spark, 0, 400_000, "old"))
    table.put(
        create_hashed_key_df(spark, 0, 4, "first"),
        remove=create_hashed_key_df(spark, 10, 13),
    )
    table.put(create_hashed_key_df(spark, 2, 6, "second"))
    table.put(create_hashed_key_df(spark, 12, 13, "back"))
    return table


@pytest.mark.parametrize(
    ("bucket_bytes", "rows_per_key"),
    [(DEFAULT_BUCKET_BYTES, 2_000), (2**18, 400_000 / 64)],
)
def test_small_updates_to_large_table_avoid_full_scan_and_rewrite(
    spark, tmp_path, bucket_bytes, rows_per_key
):
    large_table = create_large_table(spark, tmp_path, bucket_bytes)
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert len(superseded_folders(spark, large_table.path)) == 4

    matched_df = large_table.read_keys(create_hashed_key_df(spark, 0, 15).select("key"))
    assert count_scanned_rows(matched_df) < 16 * rows_per_key
    assert to_multiset(matched_df.select("value")) == {
        ("first",): 2,
        ("second",): 4,
        ("back",): 1,
        ("old",): 6,
    }
    assert large_table.read().count() == 400_000 - 2
    assert (
        large_table.read_keys(
            create_hashed_key_df(spark, 0, 1_009).select("key")
        ).count()
        == 1_007
    )


def test_batch_lookup_prunes_buckets_and_does_not_shuffle_table(spark, tmp_path):
    large_table = create_large_table(spark, tmp_path, 2**18)
    assert list(tmp_path.glob("*-full-*-in64"))
    batch_df = (
        create_hashed_key_df(spark, 100, 500_000)
        .filter(spark_bucket_id("key", 64).isin(3, 40))
        .orderBy("key")
        .limit(5_000)
    )
    keys_df = spark.createDataFrame(batch_df.select("key").toArrow())
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = large_table.read_keys(keys_df)
        missing_df = large_table.missing_keys(keys_df)
        assert (
            max(count_scanned_rows(matched_df), count_scanned_rows(missing_df))
            < 2.2 * 400_000 / 64
        )
        assert (
            "Bucketed: true" in get_physical_plan(missing_df)
            and count_shuffled_rows(missing_df) < 4 * 5_000
        )
    assert 0 < missing_df.count() == 5_000 - matched_df.count()


@pytest.mark.parametrize("keys", [["key"], ["key", "value"]])
def test_lookup_across_all_buckets_does_not_shuffle_table(spark, tmp_path, keys):
    table = KeyedTable(
        spark, str(tmp_path), {"key": "string", "value": "string"}, keys, min_buckets=4
    )
    table.put(create_hashed_key_df(spark, 0, 20_000))
    table.put(
        create_hashed_key_df(spark, -1, 1), remove=create_hashed_key_df(spark, 1, 5)
    )
    keys_df = (
        create_hashed_key_df(spark, -10, 100)
        .union(create_hashed_key_df(spark, 0, 10))
        .select("key")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read_keys(keys_df)
        assert count_shuffled_rows(matched_df) < 1_000
    assert to_multiset(matched_df) == to_multiset(
        create_hashed_key_df(spark, -1, 1).union(create_hashed_key_df(spark, 5, 100))
    )


def test_hot_leading_key_is_written_by_multiple_tasks_without_affecting_other_buckets(
    spark, tmp_path
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS owner", "id AS item"
    )
    skewed_table = KeyedTable(
        spark,
        str(tmp_path),
        {"owner": "bigint", "item": "bigint"},
        ["owner", "item"],
        min_buckets=16,
    )
    skewed_table.put(df)
    hot_key_df = skewed_table.read_one(F.lit(0))
    regular_key_df = skewed_table.read_one(F.lit(7))
    assert hot_key_df.count() == 10_020 and len(hot_key_df.inputFiles()) > 3
    assert (
        regular_key_df.count() == 20
        and len({Path(path).parent for path in regular_key_df.inputFiles()}) == 1
    )
    assert (
        skewed_table.read_keys(spark.range(5, 9).selectExpr("int(id) AS owner")).count()
        == 80
    )
    assert skewed_table.read_keys(spark.range(0).selectExpr("id AS owner")).isEmpty()


def test_keys_written_after_tracks_changes_until_table_is_replaced(spark, table):
    for key in range(5):
        table.put(
            create_df(spark, SCHEMA_DDL, [(key, "new")]),
            remove=create_df(spark, "key bigint", [(key + 10,)]),
        )
    assert to_multiset(table.keys_written_after(2)) == to_multiset(
        [(key,) for key in (2, 12, 3, 13, 4, 14)]
    )
    table.replace(create_df(spark, SCHEMA_DDL, [(9, "only")]))
    assert table.keys_written_after(2) is None and collect_tuples(table.read()) == [
        (9, "only")
    ]


def test_publish_replaces_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    published_df = publish(create_df(spark, SCHEMA_DDL, [(1, "old")]), str(tmp_path))
    publish(published_df.withColumn("value", F.lit("new")), str(tmp_path))
    assert collect_tuples(read_published(spark, str(tmp_path))) == [(1, "new")]
