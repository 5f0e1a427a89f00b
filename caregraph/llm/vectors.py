"""Embeddings inside tasks: as matrices, as directions, and as whole numbers that can be calculated with exactly."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles hold every whole number below this, and beyond it nothing else.
MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` for each component; null where that is null or not finite.

    The whole numbers stay doubles, which hold them exactly even where 64 bits would not.
    """

    def whole(component: Column) -> Column:
        scaled = component.cast("double") * scale
        rounded = F.when(
            F.abs(scaled) < MAX_EXACT_DOUBLE_INT, F.floor(scaled).cast("double")
        )
        return rounded.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, whole)


def vector_dimensions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of components of each vector; 0 for null."""
    return pc.list_value_length(vectors).fill_null(0).to_numpy()


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros. A null component becomes NaN."""
    components = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if len(components) == len(vectors) * width:
        return components.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vector_dimensions(vectors)[:, None]] = components
    return matrix


def to_python_ints(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers as Python's integers, which are slow but never overflow."""
    return np.frompyfunc(int, 1, 1)(numbers)


def to_exact_dtype(numbers: np.ndarray, largest_result: float) -> np.ndarray:
    """Whole numbers in the fastest type that is exact for results up to ``largest_result``."""
    return (
        numbers.astype(float, copy=False)
        if largest_result < MAX_EXACT_DOUBLE_INT
        else to_python_ints(numbers)
    )


def max_abs_value(numbers: np.ndarray) -> int:
    """The greatest absolute value, or 0."""
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


def is_finite_nonzero(matrix: np.ndarray) -> np.ndarray:
    """Whether each row is finite and not zero."""
    return np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)


def rescale_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in doubles, and their lengths. Scaling each by a power of two keeps squares in range, exactly."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0))
    vectors = np.ldexp(matrix.astype(float), -exponents[:, None])
    return vectors, np.linalg.norm(vectors, axis=1)
