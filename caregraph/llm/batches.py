"""Helpers for running NumPy and Arrow code on record batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm.words import to_byte_buffer

BATCH_BYTES = 7 * 2**20
SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 2**14

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).parents[2])


def configure_workers() -> None:
    """Configure the active session to run this package's UDFs.

    Adds the package's import root to the workers' ``PYTHONPATH``. Also caps the Arrow batch size unless the
    session already sets a limit, since a default batch would hold thousands of documents and all their token ids.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def broadcast_value[T](value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size. Each worker reuses its copy, including any caches, across tasks."""
    return SparkSession.active().sparkContext.broadcast(value)


def whole_text(text: Column | str) -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of ``texts`` to bound task memory. An oversized text gets its own slice, unsplit."""
    texts = texts.cast(pa.string())
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_bytes, side="right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield texts[start:end]
        start = end


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes one array per input column and returns ``return_type``."""
    configure_workers()

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(process_batch, return_type)(*columns)


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Call :func:`apply_arrow_udf` on a text column, passing ``func`` null-free slices from :func:`iter_slices`."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(texts, max_bytes, max_rows)]
        )

    return apply_arrow_udf(process_slices, return_type, whole_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Configure the workers for this package, then apply ``func`` with ``mapInArrow``."""
    configure_workers()
    return df.mapInArrow(func, schema)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-``shape`` arrays that ``func`` returns for each batch, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums_df = map_batches(df, sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
