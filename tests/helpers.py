"""Helpers for assertions on DataFrame contents, query plans and execution metrics."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from caregraph.workspace import new_scratch_path, scratch


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order. Timestamps are in UTC."""
    if any("struct<" in dtype for _, dtype in df.dtypes):
        # Arrow rejects a null struct whose fields are declared non-nullable.
        df = df.toDF(*(f"column{index}" for index in range(len(df.columns))))
        df = df.select(
            *(df[field.name].cast(field.dataType) for field in df.schema.toNullable())
        )
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final executed plan if the query has already run."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its file scans."""
    return _sum_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


@contextmanager
def shuffles_of_writes(*folders: str) -> Iterator[dict[str, list[int]]]:
    """Record :func:`count_shuffled_rows` for each write in the block, keyed by the ``folders`` its path contains."""
    shuffle_counts = {folder: [] for folder in folders}

    def track_shuffles(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, target: str, *args, **kwargs) -> None:
            for folder in folders:
                if folder in kwargs.get("path", target):
                    shuffle_counts[folder].append(count_shuffled_rows(writer._df))
            write(writer, target, *args, **kwargs)

        return wrapper

    writer_patches = {
        name: track_shuffles(getattr(DataFrameWriter, name))
        for name in ("parquet", "csv", "saveAsTable")
    }
    with patch.multiple(DataFrameWriter, **writer_patches):
        yield shuffle_counts


@contextmanager
def reads_of(*folders: str) -> Iterator[Counter]:
    """Count the block's write, count and collect actions, keyed by the ``folders`` their input paths contain."""
    read_counts, lock = Counter(), Lock()

    def track_reads(action: Callable) -> Callable:
        def wrapper(
            df_or_writer: DataFrame | DataFrameWriter, *args, **kwargs
        ) -> object:
            paths = (
                df_or_writer._df
                if isinstance(df_or_writer, DataFrameWriter)
                else df_or_writer
            ).inputFiles()
            with lock:
                read_counts.update(
                    folder
                    for folder in folders
                    if any(folder in path for path in paths)
                )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    writer_patches = {
        name: track_reads(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    df_patches = {
        name: track_reads(getattr(ClassicDataFrame, name))
        for name in ("collect", "count")
    }
    with patch.multiple(DataFrameWriter, **writer_patches), patch.multiple(
        ClassicDataFrame, **df_patches
    ):
        yield read_counts


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(plan: JavaObject) -> int:
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_subtree(fresh_df._jdf.queryExecution().executedPlan())


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def leaving_no_files(spark: SparkSession) -> Iterator[None]:
    """Fail if the block checkpoints a DataFrame or leaves files in the scratch directory."""
    with scratch(spark), patch.object(
        type(spark.range(0)), "checkpoint", side_effect=AssertionError("checkpoint")
    ):
        yield
        assert not list(
            Path(
                new_scratch_path(spark, "probe").removeprefix("file:")
            ).parent.iterdir()
        )


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but detect missing or duplicate rows."""
    return Counter(rows if isinstance(rows, list) else collect_tuples(rows))
