"""Exact Hamming-distance clustering of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m parts and assign each part a threshold of at least -1, such that the thresholds sum to
d - m + 1. Any two fingerprints within Hamming distance d are then within the threshold in at least one part
(Qin et al., ICDE 2018). Each fingerprint is indexed by its value in every part and probes the values within
its thresholds. Thresholds are chosen per fingerprint: -1 for parts where it would hit a hot bucket, and
higher for parts where its value is rare. The cost estimates affect only performance, never the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import map_batches, broadcast_value, sum_over_batches
from caregraph.operators.components import connected_components
from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.workspace import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 4096

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 100

_N_BUCKETS = 2**14
_PROBES_PER_BATCH = 2**18

# Histogram buckets use a linear hash, so flipping a given bit always XORs the bucket index with the same constant.
_BUCKET_HASH_BY_BIT = np.random.default_rng(0).integers(1, _N_BUCKETS, FINGERPRINT_BITS)

type Part = Sequence[int]


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``fingerprint`` with its ``component``, the minimum fingerprint in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. The input's
    ``fingerprint`` column must contain distinct, non-null longs and is scanned several times. ``n_parts``
    defaults to the cheapest choice for the row count. Neither it nor ``tile_rows`` affects the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    plan = broadcast_value(plan_search(fingerprints, max_distance, n_parts))

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.entries(_fingerprints_as_uint64(batch))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _build_spanning_forest(*_find_close_pairs(batch, max_distance))

    entries = map_batches(
        fingerprints,
        generate_entries,
        "bucket long, fingerprint long, is_probe boolean",
    )
    tiled = repartition_for_expansion(
        _into_tiles(entries, tile_rows), "tile"
    ).sortWithinPartitions("tile")
    edges = map_batches(tiled, verify_candidates, "one long, other long")
    return connected_components(fingerprints, edges).withColumnRenamed(
        "node", "fingerprint"
    )


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and its estimated search costs, indexed as ``costs[part, threshold + 1, histogram_bucket]``."""

    parts: Sequence[Part]
    costs: np.ndarray

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by part and fingerprint."""
        fingerprint_costs = [
            costs[:, _hash_to_buckets(fingerprints, part)]
            for part, costs in zip(self.parts, self.costs, strict=True)
        ]
        return allocate_thresholds(np.stack(fingerprint_costs))[0]

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of index entries and probe entries for the fingerprints."""
        for part, thresholds in zip(
            self.parts, self.thresholds(fingerprints), strict=True
        ):
            values = fingerprints & _bit_mask(part)
            yield _entries(values, fingerprints, is_probe=False)
            for distance in range(min(thresholds.max(), len(part)) + 1):
                flip_masks = np.array(
                    [_bit_mask(bits) for bits in combinations(part, distance)]
                )
                probe_rows = np.flatnonzero(thresholds >= distance)
                for rows in np.array_split(
                    probe_rows,
                    math.ceil(len(probe_rows) * len(flip_masks) / _PROBES_PER_BATCH),
                ):
                    probe_values = (values[rows, None] ^ flip_masks).ravel()
                    yield _entries(
                        probe_values,
                        fingerprints[rows].repeat(len(flip_masks)),
                        is_probe=True,
                    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Build a search plan from two fixed-size aggregates: pairwise bit agreement and per-part value histograms."""

    def compute_bit_agreement(batch: pa.RecordBatch) -> np.ndarray:
        signs = (
            2.0
            * (
                _fingerprints_as_uint64(batch)[:, None]
                >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
                & 1
            )
            - 1
        )
        return signs.T @ signs

    agreement = sum_over_batches(
        fingerprints, compute_bit_agreement, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    parts = group_correlated_bits(
        agreement, n_parts or choose_part_count(int(agreement[0, 0]), max_distance)
    )

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack(
            [
                np.bincount(
                    _hash_to_buckets(_fingerprints_as_uint64(batch), part),
                    minlength=_N_BUCKETS,
                )
                for part in parts
            ]
        )

    histograms = sum_over_batches(
        fingerprints, compute_histograms, (len(parts), _N_BUCKETS)
    )
    costs = [
        _estimate_costs(counts, part, max_distance)
        for counts, part in zip(histograms, parts, strict=True)
    ]
    return SearchPlan(parts, np.stack(costs))


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but produce fewer false positives, which pays off as the corpus grows.
    """

    def estimate_cost(n_parts: int) -> float:
        costs = np.stack(
            [
                _estimate_uniform_costs(n_fingerprints, width, max_distance)
                for width in _part_widths(n_parts)
            ]
        )
        return n_parts * PROBE_COST + allocate_thresholds(costs)[1].item()

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(agreement: np.ndarray, n_parts: int) -> list[Part]:
    """Greedily group the most correlated bits into the same part, so that skew is confined to a few parts."""
    affinity = np.abs(agreement - np.diag(np.diag(agreement)))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in _part_widths(n_parts):
        part = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal thresholds by part and row, and the cost per row, given ``costs[part, threshold + 1, row]``.

    A part with threshold t covers t + 1 differing bits, and together the parts must cover the distance plus one.
    Uses dynamic programming: ``min_costs[n]`` is the minimum cost of covering n bits with the parts seen so far.
    """
    n_parts, n_options, n_rows = costs.shape
    min_costs, choices = costs[0], {}
    for part in range(1, n_parts):
        options = [
            min_costs[covered::-1] + costs[part, : covered + 1]
            for covered in range(n_options)
        ]
        choices[part] = np.stack([option.argmin(axis=0) for option in options])
        min_costs = np.stack([option.min(axis=0) for option in options])

    coverage = np.zeros((n_parts, n_rows), np.int64)
    coverage[0] = n_options - 1
    for part in reversed(choices):
        coverage[part] = choices[part][coverage[0], np.arange(n_rows)]
        coverage[0] -= coverage[part]
    return coverage - 1, min_costs[-1]


def _estimate_costs(counts: np.ndarray, part: Part, max_distance: int) -> np.ndarray:
    """Estimate the probe and verification cost by threshold and histogram bucket.

    Any count above the median plus a noise margin is attributed to a single hot value in that bucket.
    """
    median = np.median(counts)
    noise_margin = 8 * (np.median(np.abs(counts - median)) + 1)
    excess_counts = np.zeros((max_distance + 2, _N_BUCKETS))
    excess_counts[1] = np.maximum(counts - median - noise_margin, 0)
    for bit in part:
        excess_counts[2:] += excess_counts[
            1:-1, np.arange(_N_BUCKETS) ^ _BUCKET_HASH_BY_BIT[bit]
        ]
    return _estimate_uniform_costs(
        counts.sum(), len(part), max_distance
    ) + excess_counts.cumsum(axis=0)


def _estimate_uniform_costs(
    n_fingerprints: int, width: int, max_distance: int
) -> np.ndarray:
    """Estimate the probe and verification cost by threshold, as a column vector, assuming uniformly distributed values."""
    n_probes = np.cumsum(
        [0.0, *(math.comb(width, distance) for distance in range(max_distance + 1))]
    )
    return n_probes[:, None] * (PROBE_COST + n_fingerprints / 2.0**width)


def _into_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each entry a ``tile`` key. Most buckets map to one tile, but skewed buckets are salted into a grid.

    Index entries are hashed to grid rows and probes to grid columns, each replicated along the other axis.
    Every probe is thus paired with every index entry in its bucket exactly once, and no tile has much more
    than ``tile_rows`` of either.
    """
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("n_rows"),
        F.ceil(F.count_if("is_probe") / tile_rows).alias("n_columns"),
    )
    skewed_buckets = materialize(
        grid_sizes.filter("n_rows > 1 OR n_columns > 1"), "crowded-buckets"
    )
    n_rows = F.greatest("n_rows", F.lit(1))
    n_columns = F.greatest("n_columns", F.lit(1))
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(F.col("is_probe"), n_columns).otherwise(n_rows),
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(F.col("is_probe"), n_rows).otherwise(n_columns) - 1
    )
    tile = F.when(F.col("is_probe"), F.xxhash64("bucket", "across", salt)).otherwise(
        F.xxhash64("bucket", salt, "across")
    )
    replicated = lookup_join(entries, skewed_buckets, "bucket", "left").withColumn(
        "across", F.explode(replica_ids)
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "is_probe")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs within ``max_distance``. All probes scan their tile's index entries in lockstep."""
    tiles = batch["tile"].to_numpy()
    fingerprints = _fingerprints_as_uint64(batch)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    probes = fingerprints[is_probe]
    indexed = fingerprints[~is_probe]
    cursors, ends = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
        for side in ("left", "right")
    )
    sources, targets = [probes[:0]], [probes[:0]]
    while (is_active := cursors < ends).any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        candidates = indexed[cursors]
        # Each pair is found from both sides, so keep only one direction.
        is_match = (np.bitwise_count(probes ^ candidates) <= max_distance) & (
            candidates < probes
        )
        sources.append(probes[is_match])
        targets.append(candidates[is_match])
        cursors += 1
    return np.concatenate(sources), np.concatenate(targets)


def _build_spanning_forest(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per fingerprint, preserving connectivity, so tasks never emit all pairs."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := roots[edges[:, edges[0] != edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    signed_nodes = nodes.view(np.int64)
    return pa.record_batch(
        {"one": signed_nodes[is_leaf], "other": signed_nodes[roots[is_leaf]]}
    )


def _entries(
    values: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    """Build a batch of index or probe entries, using the masked values as bucket keys.

    Masking preserves bit positions, so the key also identifies the part. Only zero collides across parts.
    """
    columns = [
        values.view(np.int64),
        fingerprints.view(np.int64),
        np.full(len(values), is_probe),
    ]
    return pa.record_batch(columns, names=["bucket", "fingerprint", "is_probe"])


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _bit_mask(bits: Part) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _hash_to_buckets(fingerprints: np.ndarray, part: Part) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            (fingerprints >> bit & 1).astype(np.int64) * _BUCKET_HASH_BY_BIT[bit]
            for bit in part
        ]
    )


def _part_widths(n_parts: int) -> list[int]:
    return [(FINGERPRINT_BITS + part) // n_parts for part in range(n_parts)]
