"""Exact k-means on integer vectors, accelerated by norm-of-sum bounds (Newling and Fleuret, 2016).

Each vector stores its distances to its assigned centroid and to the nearest other centroid, along with the
rounds in which they were last computed. The full centroid history is kept, so each stored distance is loosened
by the centroid's net displacement since that round. This is tighter than the sum of its per-round shifts unless
it moved in a straight line. Distances are recomputed only for vectors whose loosened bounds overlap.

Each round is one pass over the vectors without a shuffle. Cluster sums are updated incrementally from the
reassigned vectors only. Iteration stops early once no centroid moves, since further rounds would be identical.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caregraph.llm.batches import map_batches, broadcast_value
from caregraph.llm.vectors import (
    to_python_ints,
    to_padded_matrix,
    to_exact_dtype,
    max_abs_value,
)
from caregraph.workspace import iterate_until_converged

_NO_CLUSTER = -1
_BOUND_COLUMNS = {
    "cluster": "int",
    "upper": "double",
    "upper_round": "int",
    "lower": "double",
    "lower_round": "int",
}
_STATE_SCHEMA = ", ".join(
    [
        "vec_id long, vector array<double>, previous int",
        *map(" ".join, _BOUND_COLUMNS.items()),
    ]
)
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"

# Allows for square root rounding error, so that a possible tie is never pruned by the bounds.
_TOLERANCE_FACTOR = 1 + 1e-9
# Squared distances are clamped to fit in a double. A clamped upper bound still overlaps every finite lower bound.
_MAX_SQUARED_DISTANCE = 1e300
_LIMB_BASE = 2**32


class IterationStats(NamedTuple):
    """Per-round counts of vectors compared with their own centroid, compared with all centroids, and reassigned."""

    n_tightened: int
    n_rescanned: int
    n_moved: int


@dataclass(frozen=True)
class Clustering:
    """K-means result: the final ``centroids`` and each vector's ``vec_id``, ``cluster`` and squared ``distance``.

    ``work`` holds the metrics for each executed round, observed during that round's pass.
    """

    centroids: list[list[int]]
    assignments: DataFrame
    work: Sequence[IterationStats] = ()

    def applied_to(self, vectors_df: DataFrame) -> "Clustering":
        """Assign new vectors to these centroids in one pass, following the rules of :func:`cluster_vectors`.

        If there are no centroids, no vectors are assigned.
        """
        if not self.centroids:
            return self
        state_df = _init_state(vectors_df, len(self.centroids[0]))
        return Clustering(
            self.centroids,
            _compute_final_assignments(state_df, [np.array(self.centroids, object)]),
        )

    def described(self) -> DataFrame:
        """Return the assignments with ``cluster_inertia``, the total ``inertia``, and ``centroid_sha256``.

        The digest is computed over the centroid's comma-separated components. Sums that overflow a long are null.
        """
        inertia_expr = F.when(
            F.count("distance") == F.count("*"), F.try_sum("distance")
        )
        cluster_inertias = dict(
            self.assignments.groupBy("cluster").agg(inertia_expr).collect()
        )
        inertia = (
            None
            if None in cluster_inertias.values()
            else _to_long_or_none(sum(cluster_inertias.values()))
        )
        digests = [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]
        stats = {
            "cluster": pa.array(cluster_inertias.keys(), pa.int32()),
            "cluster_inertia": pa.array(cluster_inertias.values(), pa.int64()),
            "inertia": pa.array([inertia] * len(cluster_inertias), pa.int64()),
            "centroid_sha256": pa.array(
                [digests[cluster] for cluster in cluster_inertias], pa.string()
            ),
        }
        stats_df = F.broadcast(
            self.assignments.sparkSession.createDataFrame(pa.table(stats))
        )
        return self.assignments.join(stats_df, "cluster").select(
            *self.assignments.columns, *list(stats)[1:]
        )


def cluster_vectors(
    vectors_df: DataFrame, dimensions: int, k: int, n_rounds: int, seed: int = 0
) -> Clustering:
    """Run ``n_rounds`` of k-means on rows of ``vec_id`` and integer-valued ``vector``, then a final assignment pass.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if
    there are fewer. Each vector is assigned to the nearest centroid, with ties broken by lowest cluster id. Each
    centroid is updated to the floor of its cluster's mean; empty clusters keep their centroid. Arithmetic is exact
    for components of any magnitude, but a ``distance`` that overflows a long is reported as null.

    Rows with a null id, vector or component, or whose vector length differs from ``dimensions``, are dropped.
    Duplicate rows each count and each produce an output row. Extra columns are ignored; empty input gives empty output.
    """
    if min(k, dimensions) < 1 or n_rounds < 0:
        raise ValueError("k and dimensions must be at least 1, and n_rounds at least 0")
    initial_df = _init_state(vectors_df, dimensions)
    seed_rows = initial_df.orderBy(_init_sort_key(seed), "vector").limit(k).collect()
    if not seed_rows:
        return Clustering(
            [], vectors_df.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA)
        )
    centroids_by_round = [to_python_ints(np.array([row.vector for row in seed_rows]))]
    totals = np.zeros((len(seed_rows), dimensions + 1), object)
    observations: list[Observation] = []

    def should_stop() -> bool:
        return len(centroids_by_round) > n_rounds or (
            len(centroids_by_round) > 1 and np.array_equal(*centroids_by_round[-2:])
        )

    def assign_clusters(state_df: DataFrame) -> DataFrame:
        if should_stop():
            return _compute_final_assignments(state_df, centroids_by_round)
        history = broadcast_value(CentroidHistory(centroids_by_round))
        round_index = len(observations)
        state_df = map_batches(
            state_df, lambda batches: map(history.value.assign, batches), _STATE_SCHEMA
        )
        observations.append(Observation())
        return state_df.observe(
            observations[-1],
            F.expr(f"count_if(upper_round = {round_index}) AS n_tightened"),
            F.expr(f"count_if(lower_round = {round_index}) AS n_rescanned"),
            F.expr("count_if(cluster <> previous) AS n_moved"),
        )

    def run_round(state_df: DataFrame) -> DataFrame:
        totals[:] += _compute_cluster_deltas(state_df, *totals.shape)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        centroids_by_round.append(
            np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids_by_round[-1])
        )
        return assign_clusters(state_df)

    assignments_df = iterate_until_converged(
        assign_clusters(initial_df), run_round, lambda _: should_stop(), "clusters"
    )
    return Clustering(
        centroids_by_round[-1].tolist(),
        assignments_df,
        [IterationStats(**obs.get) for obs in observations],
    )


class CentroidHistory:
    """The current centroids and their displacement since each earlier round."""

    def __init__(self, centroids_by_round: Sequence[np.ndarray]):
        self.round = len(centroids_by_round) - 1
        self.centroids = centroids_by_round[-1]
        self.own_shift = np.array(
            [
                _clamped_sqrt(((past - self.centroids) ** 2).sum(axis=1))
                for past in centroids_by_round
            ]
        )
        second_largest, largest = np.sort(
            np.pad(self.own_shift, [(0, 0), (0, 1)]), axis=1
        )[:, -2:].T[:, :, None]
        self.others_shift = np.where(self.own_shift == largest, second_largest, largest)

    def assign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each vector to its nearest centroid, recomputing distances only where the bounds overlap."""
        points = to_padded_matrix(batch["vector"], self.centroids.shape[1])
        bounds = {name: batch[name].to_numpy().copy() for name in _BOUND_COLUMNS}
        cluster, upper, upper_round, lower, lower_round = bounds.values()
        previous = cluster.copy() if self.round else np.full_like(cluster, _NO_CLUSTER)

        def find_overlapping_rows() -> np.ndarray:
            drift = (
                self.own_shift[upper_round, cluster]
                + self.others_shift[lower_round, cluster]
            )
            return np.flatnonzero((upper + drift) * _TOLERANCE_FACTOR >= lower)

        rows = find_overlapping_rows()
        upper[rows], upper_round[rows] = (
            _clamped_sqrt(self._distances_to(points[rows], cluster[rows])),
            self.round,
        )

        rows = find_overlapping_rows()
        distances = self._distances_to_all(points[rows])
        two_nearest = np.partition(
            np.pad(_clamped_sqrt(distances), [(0, 0), (0, 1)], constant_values=np.inf),
            1,
        )[:, :2]
        cluster[rows], lower_round[rows] = distances.argmin(axis=1), self.round
        upper[rows], lower[rows] = two_nearest.T
        return pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "previous": previous,
                **bounds,
            }
        )

    def final_assignments(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Run :meth:`assign` and return exact squared distances in place of the vectors and bounds."""
        batch = self.assign(batch)
        points = to_padded_matrix(batch["vector"], self.centroids.shape[1])
        distances = self._distances_to(points, batch["cluster"].to_numpy())
        long_distances = (
            distances.astype(np.int64)
            if distances.dtype == float
            else list(map(_to_long_or_none, distances))
        )
        return batch.select(["vec_id", "cluster"]).append_column(
            "distance", pa.array(long_distances, pa.int64())
        )

    def _distances_to(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        points, centroids = self._exact_with(points)
        return ((points - centroids[clusters]) ** 2).sum(axis=1)

    def _distances_to_all(self, points: np.ndarray) -> np.ndarray:
        points, centroids = self._exact_with(points)
        return (
            (points**2).sum(axis=1)[:, None]
            - 2 * (points @ centroids.T)
            + (centroids**2).sum(axis=1)
        )

    def _exact_with(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_distance = (
            points.shape[1]
            * (max_abs_value(points) + max_abs_value(self.centroids)) ** 2
        )
        return to_exact_dtype(points, max_distance), to_exact_dtype(
            self.centroids, max_distance
        )


def _init_state(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    """Filter to valid vectors and set their bounds to zero. Zero bounds overlap, forcing a full first pass."""
    valid_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    ).filter(
        F.col("vec_id").isNotNull()
        & (F.size("vector") == dimensions)
        & F.forall("vector", F.isnotnull)
    )
    return valid_df.withColumns(
        {name: F.lit(0).cast(data_type) for name, data_type in _BOUND_COLUMNS.items()}
    )


def _compute_final_assignments(
    state_df: DataFrame, centroids_by_round: Sequence[np.ndarray]
) -> DataFrame:
    history = broadcast_value(CentroidHistory(centroids_by_round))
    return map_batches(
        state_df,
        lambda batches: map(history.value.final_assignments, batches),
        _ASSIGNMENT_SCHEMA,
    )


def _init_sort_key(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)


def _compute_cluster_deltas(
    state_df: DataFrame, n_clusters: int, width: int
) -> np.ndarray:
    """Return one round's change in each cluster's component sums, with the change in size as the last column.

    Tasks emit their partial sums as 32-bit limbs so that Spark can aggregate arbitrarily large integers.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra row absorbs the subtractions for vectors with no previous cluster.
        deltas = np.zeros((n_clusters + 1, width), object)
        for batch in batches:
            points = np.pad(
                to_padded_matrix(batch["vector"], width - 1),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            points = to_exact_dtype(points, len(points) * max_abs_value(points))
            sums = np.zeros(deltas.shape, points.dtype)
            np.add.at(sums, batch["cluster"].to_numpy(), points)
            np.subtract.at(sums, batch["previous"].to_numpy(), points)
            deltas += to_python_ints(sums)
        indices = np.flatnonzero(deltas[:_NO_CLUSTER])
        signs = np.sign(deltas.flat[indices])
        remaining = np.abs(deltas.flat[indices])
        position = 0
        while remaining.any():
            limbs = (signs * (remaining % _LIMB_BASE)).astype(np.int64)
            yield pa.record_batch(
                {
                    "cell": indices,
                    "place": np.full(len(indices), position),
                    "digit": limbs,
                }
            )
            remaining = remaining // _LIMB_BASE
            position = position + 1

    reassigned_df = state_df.filter("cluster <> previous").select(
        "vector", "cluster", "previous"
    )
    limbs_df = map_batches(
        reassigned_df, sum_partition, "cell long, place long, digit long"
    )
    deltas = np.zeros((n_clusters, width), object)
    for index, position, limb in (
        limbs_df.groupBy("cell", "place").sum("digit").collect()
    ):
        deltas.flat[index] += limb * _LIMB_BASE**position
    return deltas


def _clamped_sqrt(squared_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(squared_distances, _MAX_SQUARED_DISTANCE).astype(float))


def _to_long_or_none(number: int) -> int | None:
    return number if number < 2**63 else None
