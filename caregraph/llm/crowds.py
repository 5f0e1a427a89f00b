"""Detection of large, dense clusters of near-duplicate embeddings, whose members need no pairwise comparison.

Two vectors within half the threshold angle of a centroid are within the threshold angle of each other, so all
pairs in such a cluster match without being compared. Centroids are estimated from a bounded sample.
Missing a cluster in the sample only affects run time, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caregraph.llm.samples import hash_uniform
from caregraph.llm.vectors import is_finite_nonzero, rescale_with_norms
from caregraph.llm.words import to_numpy

NO_DENSE_CLUSTER = 0
SAMPLE_ROWS = 2_048

# Minimum number of sampled members per cluster. This also bounds the number of centroids.
_MIN_SAMPLED_ROWS = 16


@dataclass(frozen=True)
class Crowds:
    """Dense clusters as (label, unit centroid) pairs. Members of a cluster have pairwise cosine >= ``min_cosine``."""

    centres: Sequence[tuple[object, np.ndarray]]
    min_cosine: float

    @classmethod
    def find(
        cls,
        df: DataFrame,
        n_rows: int,
        min_cosine: float,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Crowds":
        """Find dense clusters by sampling about ``sample_rows`` of the ``n_rows`` labelled embeddings in ``df``."""
        sample_df = df.filter(
            hash_uniform("vec_id", "embedding") * n_rows < sample_rows
        ).limit(2 * sample_rows)
        vectors_by_label_and_dim = defaultdict(list)
        centroids = []
        for label, vector in sample_df.select("label", "embedding").collect():
            vectors_by_label_and_dim[label, len(vector)].append(vector)
        for (label, _), vectors in vectors_by_label_and_dim.items():
            matrix = np.array(vectors, float)
            scaled, norms = rescale_with_norms(matrix[is_finite_nonzero(matrix)])
            unit_vectors = scaled / norms[:, None]
            is_neighbour = unit_vectors @ unit_vectors.T >= min_cosine
            while (n_neighbours := is_neighbour.sum(axis=1)).max(
                initial=0
            ) >= _MIN_SAMPLED_ROWS:
                is_member = is_neighbour[n_neighbours.argmax()].copy()
                vector_sum = unit_vectors[is_member].sum(axis=0)
                centroids.append((label, vector_sum / np.linalg.norm(vector_sum)))
                is_neighbour[:, is_member] = False
        return cls(centroids, min_cosine)

    def numbers(self, labels: pa.Array, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's 1-based cluster id, or ``NO_DENSE_CLUSTER`` if it belongs to none."""
        half_angle_cosine = math.sqrt((1 + self.min_cosine) / 2) + 1e-9
        cluster_ids = np.full(len(unit_vectors), NO_DENSE_CLUSTER)
        for cluster_id, (label, centroid) in enumerate(self.centres, start=1):
            if len(centroid) == unit_vectors.shape[1]:
                is_member = to_numpy(pc.equal(labels, label)) & (
                    unit_vectors @ centroid >= half_angle_cosine
                )
                cluster_ids[is_member & (cluster_ids == NO_DENSE_CLUSTER)] = cluster_id
        return cluster_ids
