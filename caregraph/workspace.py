"""Scratch space on the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir`` instead of being cached on executors,
so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_IN_MEMORY_ROWS = 2_000
MAX_IN_MEMORY_ROW_BYTES = 2**16

_SCRATCH_PROPERTY = "caregraph.scratch"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caregraph-"))
    return spark.sparkContext.getCheckpointDir()


def _get_work_dir(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
        or f"{get_shared_dir(spark)}/caregraph"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_get_work_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_shared_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that provides a temporary directory on shared storage."""
    return files.temporary_folder(spark, _get_work_dir(spark))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Give a block, and any concurrent actions it submits, a dedicated scratch directory that is deleted on exit.

    Use this for jobs that write their own output and should leave no intermediate copies of personal data.
    """
    previous_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    with temporary_shared_dir(spark) as scratch_dir:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)


def materialize(rows: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives Spark accurate size
    statistics, so it broadcasts the result in a join only if it is small.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix), codec)


def materialize_in_memory(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but keep one person's rows off storage, where a data deletion would miss them.

    Up to ``MAX_IN_MEMORY_ROWS`` rows of at most ``MAX_IN_MEMORY_ROW_BYTES`` each become a local relation in
    the query plan. Anything larger falls back to :func:`checkpoint`, whose files Spark's context cleaner,
    if enabled, deletes once they are no longer referenced.
    """
    # Arrow rejects a null struct whose fields are declared non-nullable.
    row_struct = F.struct("*").cast(rows.schema.toNullable())
    size_capped_df = rows.select(
        F.when(
            F.octet_length(F.to_json(row_struct)) <= MAX_IN_MEMORY_ROW_BYTES, row_struct
        ).alias("row")
    )
    arrow_table = size_capped_df.limit(MAX_IN_MEMORY_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_IN_MEMORY_ROWS or arrow_table["row"].null_count:
        return checkpoint(rows)
    return rows.sparkSession.createDataFrame(arrow_table, size_capped_df.schema).select(
        "row.*"
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so that long-running jobs do not accumulate them."""
    with temporary_shared_dir(rows.sparkSession) as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/rows")


def iterate_until_converged(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    prefix: str,
) -> DataFrame:
    """Apply ``step`` until convergence. Each iteration is materialized, then deleted once the next is written."""
    spark, previous_dir = rows.sparkSession, None
    while True:
        current_dir = files.ManagedFolder(spark, _get_work_dir(spark), prefix)
        rows = _write_and_read(rows, f"{current_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        if has_converged(rows):
            return rows
        rows, previous_dir = step(rows), current_dir


def _write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Cheaper than :func:`materialize` when the query plan does not depend on their size."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
