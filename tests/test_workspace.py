from unittest.mock import Mock

import pytest

from caregraph.sources import files
from caregraph.workspace import (
    MAX_IN_MEMORY_ROW_BYTES,
    MAX_IN_MEMORY_ROWS,
    CHECKPOINT_DIR_KEY,
    materialize_in_memory,
    iterate_until_converged,
    materialize,
    materialized,
    map_concurrently,
    scratch,
    get_shared_dir,
)
from tests.helpers import (
    to_multiset,
    count_spark_jobs,
    leaving_no_files,
    collect_tuples,
)


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session(master, {}))


def test_materialize_writes_to_shared_storage(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_map_concurrently_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda divisor: 6 // divisor, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 6 // divisor, [1, 0, 3])


def test_materialized_context_deletes_only_its_own_files(spark):
    persistent_df = materialize(spark.range(3), "test")
    with materialized(persistent_df) as temp_df:
        assert temp_df.count() == 3
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert persistent_df.count() == 3


def test_iterate_until_converged_keeps_only_last_iteration_files(spark):
    iteration_paths = []

    def has_converged(df) -> bool:
        iteration_paths.append(df.inputFiles()[0])
        return df.first().id == 2

    assert (
        iterate_until_converged(
            spark.range(1),
            lambda df: df.selectExpr("id + 1 AS id"),
            has_converged,
            "test",
        )
        .first()
        .id
        == 2
    )
    assert [files.exists(spark, path) for path in iteration_paths] == [
        False,
        False,
        True,
    ]


def test_scratch_cleans_up_files_written_by_worker_threads(spark):
    with scratch(spark):
        scratch_paths = map_concurrently(
            spark,
            lambda n_rows: materialize(spark.range(n_rows), "test").inputFiles()[0],
            [1, 2],
        )
        assert all(files.exists(spark, path) for path in scratch_paths)
    assert not any(files.exists(spark, path) for path in scratch_paths)
    assert "temporary" not in materialize(spark.range(1), "test").inputFiles()[0]


@pytest.mark.parametrize("n_rows", [0, MAX_IN_MEMORY_ROWS])
def test_materialize_in_memory_preserves_types_and_values_without_files_or_spark_jobs(
    spark, n_rows
):
    nested_expr = "array(struct(timestamp'1900-01-01 00:00:00Z' AS at, date'0001-01-01' AS day, id / 3 AS share))"
    df = (
        spark.range(n_rows)
        .coalesce(1)
        .selectExpr(
            "id AS row", f"if(id % 2 = 0, struct({nested_expr} AS a), NULL) AS b"
        )
    )
    with leaving_no_files(spark):
        materialized_df = materialize_in_memory(df)
    assert materialized_df.dtypes == df.dtypes and collect_tuples(
        materialized_df
    ) == collect_tuples(df)
    assert count_spark_jobs(spark, materialized_df.collect) == 0


@pytest.mark.parametrize(
    ("n_rows", "width"), [(MAX_IN_MEMORY_ROWS + 1, 0), (2, MAX_IN_MEMORY_ROW_BYTES)]
)
def test_materialize_in_memory_keeps_data_on_executors_when_limits_exceeded(
    spark, n_rows, width
):
    df = spark.range(n_rows).selectExpr(f"repeat('x', id * {width}) AS text")
    materialized_df = materialize_in_memory(df)
    assert (
        to_multiset(materialized_df) == to_multiset(df)
        and count_spark_jobs(spark, materialized_df.collect) > 0
    )
