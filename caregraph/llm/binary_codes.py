"""Binary quantization for estimating inner products with known error bounds (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and encoded as one sign bit per dimension. The cosine between the
normalized code and the rotated vector is stored as the *correction* factor. The code's inner product
with another vector, divided by the correction, is an unbiased estimate of the true inner product.
Because the rotation is random, the error behaves like one coordinate of a random unit vector,
regardless of the data distribution.
"""

import math
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa

from caregraph.llm.words import from_byte_buffer, to_byte_buffer

CODE_COLUMNS = {
    "bits": "binary",
    "correction": "float",
    "levels": "binary",
    "step": "float",
}

_MAX_LEVEL = 127


@dataclass(frozen=True)
class BinaryCodes:
    """Quantized vectors, each with its packed sign ``bits`` and ``correction`` factor.

    For the query side of an inner product, the rotated vector is also stored as int8 ``levels`` with scale ``step``.
    """

    bits: np.ndarray
    correction: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> "BinaryCodes":
        """Quantize a matrix of unit vectors, one per row."""
        rotation, dither = _random_rotation_and_dither(unit_vectors.shape[1], seed)
        rotated = unit_vectors @ rotation
        correction = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        step = np.abs(rotated).max(axis=1) / _MAX_LEVEL
        # Stochastic rounding keeps the estimates unbiased.
        levels = (
            np.floor(rotated / step[:, None] + dither)
            .clip(-_MAX_LEVEL, _MAX_LEVEL)
            .astype(np.int8)
        )
        return cls(
            np.packbits(rotated > 0, axis=1),
            correction.astype(np.float32),
            levels,
            step.astype(np.float32),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "BinaryCodes":
        """Read codes from the ``CODE_COLUMNS`` of a table. All vectors must have the same dimension."""

        def read_matrix(name: str) -> np.ndarray:
            return to_byte_buffer(table[name].combine_chunks().cast(pa.binary()))[
                0
            ].reshape(table.num_rows, -1)

        return cls(
            read_matrix("bits"),
            table["correction"].to_numpy(),
            read_matrix("levels").view(np.int8),
            table["step"].to_numpy(),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        """Convert the codes to Arrow columns; the inverse of :meth:`from_table`."""

        def to_arrow(values: np.ndarray) -> pa.Array:
            if values.ndim == 1:
                return pa.array(values)
            return from_byte_buffer(
                values.ravel(),
                values.shape[1] * np.arange(len(values) + 1),
                pa.binary(),
            )

        return {name: to_arrow(getattr(self, name)) for name in CODE_COLUMNS}

    def __getitem__(self, rows: slice | np.ndarray) -> "BinaryCodes":
        return BinaryCodes(*(getattr(self, field.name)[rows] for field in fields(self)))

    def estimators(self) -> np.ndarray:
        """Return rows whose inner products with other vectors' :meth:`queries` estimate cosine similarity."""
        signs = 2 * np.unpackbits(self.bits, axis=1).astype(np.float32) - 1
        return signs / (math.sqrt(signs.shape[1]) * self.correction[:, None])

    def queries(self) -> np.ndarray:
        """Dequantize ``levels`` into approximate rotated vectors."""
        return self.levels * self.step[:, None]

    def least_estimates(self, cosine: float, miss_probability: float) -> np.ndarray:
        """Return per-code thresholds that miss a similarity of ``cosine`` or more with at most ``miss_probability``."""
        # Split the miss probability evenly between the code's error and the query's rounding error.
        n_sigmas = math.sqrt(2 * math.log(2 / miss_probability))
        tangent = np.sqrt(np.maximum(1 - self.correction**2, 0)) / self.correction
        code_error = tangent * math.sqrt((1 - cosine**2) / (self.levels.shape[1] - 1))
        rounding_error = 1 / (2 * _MAX_LEVEL * self.correction)
        return cosine - n_sigmas * (code_error + rounding_error)


@lru_cache(maxsize=4)
def _random_rotation_and_dither(
    dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation into the next multiple of 64 dimensions, and a dither per dimension."""
    rng = np.random.default_rng([seed, dimensions])
    n_bits = 64 * math.ceil(dimensions / 64)
    q, r = np.linalg.qr(rng.standard_normal((n_bits, dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(n_bits)
