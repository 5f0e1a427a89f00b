"""Exact top-k inner product search using the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the vectors, sorted by descending component magnitude and scanned in order.
The components read so far give a vector's partial score, and the next magnitude in each list gives upper and
lower bounds on the remainder. A query terminates once no vector outside its top k has an upper bound that
reaches the k-th highest lower bound. Full scores are then computed only for the top k.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard for one block
and emits k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import configure_workers
from caregraph.llm.vectors import (
    to_padded_matrix,
    to_exact_dtype,
    vector_dimensions,
    max_abs_value,
)
from caregraph.operators.joins import repartition_for_expansion
from caregraph.operators.ranking import top_k
from caregraph.workspace import materialize

SHARD_ROWS = 2**13
BLOCK_ROWS = 2**14

_QUERIES_PER_CHUNK = 128
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()),
        "excess": pa.list_(pa.int32()),
    }
)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start at 1,
    and ties are broken by the smaller id. ``skip_own_id`` excludes the vector with the same id as the query.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum
    vector. Short or empty vectors are zero-padded. If either input is empty, so is the result. Ranks are
    exact for components of any magnitude, but a score that overflows 64 bits is returned as null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k + skip_own_id)

    configure_workers()
    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    schema = "query_id long, vec_id long, score long, excess array<int>"
    candidates = blocks.cogroup(shards).applyInArrow(search_shard, schema)
    if skip_own_id:
        candidates = candidates.filter("vec_id <> query_id")
    overflow_key = F.coalesce("excess", F.lit(_bigint_sort_key(0)))
    ranked = top_k(
        candidates,
        ["query_id"],
        [F.desc("score"), overflow_key.desc(), "vec_id"],
        k,
        "rank",
    )
    return ranked.select(
        "query_id",
        "rank",
        "vec_id",
        F.when(F.isnull("excess"), F.col("score")).alias("score"),
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(F.col("vec_id").cast("long"), "vector")
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row into one of ``n_partitions`` partitions and replicate it for each partition of the other side."""
    partitioned = df.withColumn(
        partition_col, F.pmod(F.hash("vec_id"), F.lit(n_partitions))
    )
    return repartition_for_expansion(
        partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ),
        "block",
        "shard",
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _RESULT_SCHEMA.empty_table()
    queries, vectors = _to_exact_matrices(block["vector"], shard["vector"])
    index = SortedLists(vectors)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    batches = []
    for start in range(0, len(queries), _QUERIES_PER_CHUNK):
        chunk = slice(start, start + _QUERIES_PER_CHUNK)
        top_indices, _ = index.search(queries[chunk], k)
        scores = _clamp_to_int64(
            (queries[chunk, None, :] * vectors[top_indices]).sum(axis=2).ravel()
        )
        columns = [
            query_ids[chunk].repeat(top_indices.shape[1]),
            vec_ids[top_indices].ravel(),
            *scores,
        ]
        batches.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(batches)


def _to_exact_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to matrices of equal width, with a dtype that represents every score bound exactly."""
    width = int(max(vector_dimensions(queries).max(), vector_dimensions(vectors).max()))
    matrices = [to_padded_matrix(queries, width), to_padded_matrix(vectors, width)]
    max_score = width * math.prod(max_abs_value(matrix) + 1 for matrix in matrices)
    return [
        to_exact_dtype(matrix, 2 * (max_score + 1) * len(vectors))
        for matrix in matrices
    ]


def _clamp_to_int64(scores: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the scores clamped to int64, and each overflow amount as a sort key (null if in range)."""
    excess_type = _RESULT_SCHEMA.field("excess").type
    if scores.dtype == float:
        return scores.astype(np.int64), pa.nulls(len(scores), excess_type)
    clamped = scores.clip(-(2**63), 2**63 - 1)
    return clamped.astype(np.int64), pa.array(
        [_bigint_sort_key(excess) if excess else None for excess in scores - clamped],
        excess_type,
    )


def _bigint_sort_key(number: int) -> list[int]:
    """Encode an integer of any size as an order-preserving list: its digit count, then its digits, all signed."""
    digits = str(abs(number))
    return [(-1 if number < 0 else 1) * int(part) for part in (len(digits), *digits)]


class SortedLists:
    """An index with one list of (row, component) pairs per dimension of ``vectors``, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._components = np.take_along_axis(vectors, self._rows, axis=0)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and the scan depth it needed. Ties go to the lower index."""
        n_vectors, n_dimensions = self._rows.shape
        k = min(k, n_vectors)
        top_indices = np.zeros((len(queries), k), np.int64)
        depths = np.zeros(len(queries), np.int64)
        seen_components = np.zeros_like(self._components)
        unseen_mask = np.ones_like(self._components)
        active_queries = np.arange(len(queries))
        candidates = np.arange(n_vectors)
        depth = 0

        for next_depth in _depths(n_vectors):
            scanned = (self._rows[depth:next_depth], np.arange(n_dimensions))
            seen_components[scanned], unseen_mask[scanned] = (
                self._components[depth:next_depth],
                0,
            )
            depth = next_depth
            frontier = np.abs(self._components[depth]) if depth < n_vectors else 0

            # Scale the scores and subtract the row index to break ties without otherwise changing their order.
            weights = n_vectors * queries[active_queries]
            partial_scores = weights @ seen_components[candidates].T - candidates
            residual_bounds = (np.abs(weights) * frontier) @ unseen_mask[candidates].T
            kth_lower_bound = np.partition(
                partial_scores - residual_bounds, -k, axis=1
            )[:, [-k]]
            may_qualify = partial_scores + residual_bounds >= kth_lower_bound

            is_finished = may_qualify.sum(axis=1) == k
            top_indices[active_queries[is_finished]] = candidates[
                may_qualify[is_finished].nonzero()[1]
            ].reshape(-1, k)
            depths[active_queries] = depth
            active_queries = active_queries[~is_finished]
            candidates = candidates[may_qualify[~is_finished].any(axis=0)]
            if not len(active_queries):
                break
        return top_indices, depths


def _depths(n_vectors: int) -> Iterator[int]:
    """Yield the scan depths at which to check bounds: once early for skewed vectors, then at shrinking intervals."""
    yield n_vectors // 16
    remaining = n_vectors
    while remaining:
        remaining //= 4
        yield n_vectors - remaining
