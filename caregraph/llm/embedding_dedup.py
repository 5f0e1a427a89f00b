"""Near-duplicate detection for embeddings by cosine similarity.

1. Exact duplicates are collapsed, and each distinct vector gets a :mod:`binary code <caregraph.llm.binary_codes>`.
2. Each label is partitioned into random :mod:`LSH cells <caregraph.llm.cells>`, once per *band*. Larger labels
   get more cells, and enough bands to keep the false negative probability below the same bound.
   A cell that is still too large is split into blocks, with one *tile* per unordered pair of blocks.
3. Only the codes are shuffled to the tiles, where similarity estimates and their confidence bounds select
   the candidate vectors that may have a near-duplicate.
4. Full embeddings are joined back for the candidates only, and candidate pairs are verified exactly. Each tile
   emits one row per linked vector: its link count and a vector in the same connected component.

Pairs therefore exist only inside a task, one block at a time. Members of a dense cluster (``crowd``) are linked
by the triangle inequality instead (:mod:`caregraph.llm.crowds`), and are only compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import map_batches
from caregraph.llm.binary_codes import CODE_COLUMNS, BinaryCodes
from caregraph.llm.cells import assign_lsh_cells, collision_probability
from caregraph.llm.crowds import NO_DENSE_CLUSTER, SAMPLE_ROWS, Crowds
from caregraph.llm.vectors import (
    to_padded_matrix,
    is_finite_nonzero,
    vector_dimensions,
    rescale_with_norms,
)
from caregraph.llm.words import to_list_array, offsets_from_sizes
from caregraph.operators.components import connected_components
from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.workspace import materialize

MISS_PROBABILITY = 1e-6
TILE_ROWS = 2**13

_CELL_KEYS = ["label", "dimensions", "band", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low_block", "high_block"]
_LINK_SCHEMA = pa.schema(dict.fromkeys(["row", "n_links", "connected_to"], pa.int64()))
_CHUNK_ROWS = 128
# Bands whose cell ids are shuffled with each code. Most near-duplicates collide in these and are not fetched again.
_CARRIED_BANDS = 4


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with the same label whose double-precision cosine similarity is at least ``min_cosine``.

    There are no false positives. A pair exactly at the threshold is missed with at most ``miss_probability``
    regardless of table size, and more similar pairs far less often. Each task compares two blocks of about
    ``tile_rows`` rows. Dense clusters are detected on a sample of about ``sample_rows`` rows.
    """

    min_cosine: float
    miss_probability: float = MISS_PROBABILITY
    tile_rows: int = TILE_ROWS
    sample_rows: int = SAMPLE_ROWS
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.miss_probability < 1
            and self.tile_rows > 0
        ):
            raise ValueError(
                "min_cosine and miss_probability must lie between 0 and 1, and tile_rows above 0"
            )

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        The input needs ``vec_id``, ``label`` and ``embedding``; other columns are ignored. ``component_id`` is
        the minimum id in the connected component, and the row with that id is ``kept``. A row has no links if
        its id or label is null, or if its vector is null, empty, zero or has a null or non-finite element.
        Vectors of different dimensions are not compared. Each row counts as a separate vector, so duplicate
        rows link to each other. Empty input gives empty output.
        """
        rows = embeddings.select("vec_id", "label", "embedding")
        encoded = materialize(self._encoded(rows.dropna()), "encoded-vectors")
        links = materialize(
            self._links(encoded).union(_link_dense_clusters(encoded)), "vector-links"
        )

        neighbor_counts = links.groupBy("row").agg(F.sum("n_links").alias("n_partners"))
        linked = encoded.select("row", "vec_id", "digest", "n_copies").join(
            neighbor_counts, "row", "left"
        )
        linked = linked.withColumn(
            "n_links", F.expr("coalesce(n_partners, 0) + n_copies - 1")
        ).filter("n_links > 0")
        linked = materialize(
            linked.select("row", "vec_id", "digest", "n_links"), "linked-vectors"
        )
        components = connected_components(
            linked.select("row"), links.select("row", "connected_to")
        )
        linked = linked.join(components.toDF("row", "component"), "row")
        min_ids = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
        component_lookup = lookup_join(linked, min_ids, "component").select(
            "digest", "n_links", "component_id"
        )

        keyed_rows = rows.select(
            "vec_id", F.when(F.col("vec_id").isNotNull(), _dedup_key()).alias("digest")
        )
        component_id = F.coalesce("component_id", "vec_id")
        return lookup_join(keyed_rows, component_lookup, "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def banding(self, n_rows: int) -> tuple[int, int]:
        """Return the lowest-cost (bits per cell id, number of bands) for a label with ``n_rows`` rows."""
        return _choose_banding(self, max(n_rows - 1, 0).bit_length())

    def _encoded(self, rows: DataFrame) -> DataFrame:
        """Return one ``row`` per distinct valid vector, with its minimum id, copy count, code, cluster and LSH cells."""
        label_sizes = materialize(
            rows.groupBy("label").agg(F.count("*").alias("label_rows")), "label-sizes"
        )
        n_rows = label_sizes.agg(F.sum("label_rows")).first()[0] or 0
        dense_clusters = Crowds.find(rows, n_rows, self.min_cosine, self.sample_rows)

        grouped = rows.groupBy("label", "embedding")
        distinct = lookup_join(
            grouped.agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
            ),
            label_sizes,
            "label",
        )
        added_types = {**CODE_COLUMNS, "crowd": "long", "cells": "array<long>"}
        schema = ", ".join(map(" ".join, [*distinct.dtypes, *added_types.items()]))
        derived_columns = {
            "row": F.monotonically_increasing_id(),
            "dimensions": F.size("embedding"),
            "digest": _dedup_key(),
        }
        return map_batches(
            distinct, lambda batches: self._encode(batches, dense_clusters), schema
        ).withColumns(derived_columns)

    def _encode(
        self, batches: Iterator[pa.RecordBatch], dense_clusters: Crowds
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_sizes, size_indices = np.unique(
                batch["label_rows"].to_numpy(), return_inverse=True
            )
            bandings = np.array([self.banding(size) for size in label_sizes.tolist()])
            shapes = np.column_stack(
                [vector_dimensions(batch["embedding"]), bandings[size_indices]]
            )
            for shape in np.unique(shapes, axis=0):
                dimensions, n_bits, n_bands = shape.tolist()
                shape_batch = batch.filter((shapes == shape).all(axis=1))
                matrix = to_padded_matrix(shape_batch["embedding"], dimensions)
                is_valid = is_finite_nonzero(matrix)
                if not is_valid.any():
                    continue
                valid_batch, (vectors, norms) = shape_batch.filter(
                    is_valid
                ), rescale_with_norms(matrix[is_valid])
                unit_vectors = vectors / norms[:, None]
                new_columns = BinaryCodes.of(unit_vectors, self.seed).to_columns()
                new_columns |= {
                    "crowd": dense_clusters.numbers(valid_batch["label"], unit_vectors)
                }
                cells = assign_lsh_cells(unit_vectors, n_bits, n_bands, self.seed)
                new_columns |= {
                    "cells": to_list_array(
                        offsets_from_sizes(np.full(len(cells), n_bands)), cells.ravel()
                    )
                }
                yield pa.record_batch(
                    [*valid_batch.columns, *new_columns.values()],
                    names=[*batch.column_names, *new_columns],
                )

    def _links(self, encoded: DataFrame) -> DataFrame:
        cells = F.posexplode("cells").alias("band", "cell")
        entries = encoded.select(
            "label", "dimensions", cells, "row", "crowd", "cells", *CODE_COLUMNS
        )
        tiles = self._into_tiles(
            entries.withColumn("cells", F.slice("cells", 1, _CARRIED_BANDS))
        )
        candidate_schema = tiles.drop("cells", *CODE_COLUMNS).schema

        def find_candidates(tile: pa.Table) -> pa.Table:
            return _Tile(tile, self).contenders()

        def find_links(tile: pa.Table) -> pa.Table:
            return _Tile(tile, self).links()

        candidates = (
            repartition_for_expansion(tiles, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(find_candidates, candidate_schema)
        )
        full_vectors = encoded.select(
            "row", "embedding", "n_copies", "cells", *CODE_COLUMNS
        )
        candidate_vectors = lookup_join(
            materialize(candidates, "contenders"), full_vectors, "row"
        )
        link_schema = ", ".join(f"{name} long" for name in _LINK_SCHEMA.names)
        return (
            repartition_for_expansion(candidate_vectors, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(find_links, link_schema)
        )

    def _into_tiles(self, entries: DataFrame) -> DataFrame:
        """Hash-partition each cell into blocks, and replicate each entry to one tile per block it is compared with.

        Each dense cluster has its own blocks, which are not compared with each other.
        """

        def make_block_id(cluster_col: str, block_index: Column) -> Column:
            return F.shiftleft(cluster_col, 32) + block_index

        block_counts = entries.groupBy(*_CELL_KEYS, "crowd").agg(
            F.ceil(F.count("*") / self.tile_rows).alias("n_blocks")
        )
        is_divided = F.bool_or(
            (F.col("n_blocks") > 1) | (F.col("crowd") != NO_DENSE_CLUSTER)
        ).alias("is_divided")
        blocks_by_cluster = F.map_from_entries(
            F.collect_list(F.struct("crowd", "n_blocks"))
        ).alias("n_blocks")
        divided_cells = (
            block_counts.groupBy(*_CELL_KEYS)
            .agg(blocks_by_cluster, is_divided)
            .filter("is_divided")
        )

        n_blocks = F.coalesce("n_blocks", F.expr(f"map({NO_DENSE_CLUSTER}L, 1L)"))
        assigned = lookup_join(
            entries, materialize(divided_cells, "divided-cells"), _CELL_KEYS, "left"
        ).select(
            *entries.columns,
            make_block_id(
                "crowd", F.pmod(F.xxhash64("row"), n_blocks[F.col("crowd")])
            ).alias("block"),
            F.explode(n_blocks).alias("other_crowd", "n_others"),
        )
        assigned = assigned.filter(
            (F.col("crowd") == NO_DENSE_CLUSTER)
            | (F.col("crowd") != F.col("other_crowd"))
        )
        assigned = assigned.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))
        )
        other_block = make_block_id("other_crowd", F.col("number"))
        tiles = assigned.withColumns(
            {
                "low_block": F.least("block", other_block),
                "high_block": F.greatest("block", other_block),
            }
        )
        return tiles.select(*_TILE_KEYS, "block", "row", "cells", *CODE_COLUMNS)


class _Tile:
    """Pairwise comparison of two blocks of one LSH cell, or of one block with itself."""

    def __init__(self, rows: pa.Table, search: EmbeddingDedup):
        self._rows = rows.sort_by([("block", "ascending"), ("row", "ascending")])
        self._search = search

    def contenders(self) -> pa.Table:
        """Return the tile keys, block and row id of each row that belongs to a candidate pair."""
        is_candidate = np.zeros(self._rows.num_rows, bool)
        for left, right, _ in self._open_pairs():
            is_candidate[left] = is_candidate[right] = True
        return self._rows.drop_columns(["cells", *CODE_COLUMNS]).filter(is_candidate)

    def links(self) -> pa.Table:
        """Return each linked row's link count in this tile, including duplicates, and its component's root row."""
        rows = self._rows["row"].to_numpy()
        n_copies = self._rows["n_copies"].to_numpy()
        vectors, norms = rescale_with_norms(
            to_padded_matrix(self._rows["embedding"], self._value("dimensions"))
        )
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right, is_candidate in self._open_pairs():
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_link = is_candidate & (cosines >= self._search.min_cosine)
            n_links[left] += is_link @ n_copies[right]
            n_links[right] += n_copies[left] @ is_link
            i, j = np.nonzero(is_link & (roots[left, None] != roots[right]))
            roots = _merge_components(roots, np.stack([left[i], right[j]]))
        return pa.table([rows, n_links, rows[roots]], schema=_LINK_SCHEMA).filter(
            n_links > 0
        )

    def _open_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield :meth:`_near_pairs`, excluding pairs whose ``cells`` collide in an earlier band and are counted there."""
        earlier_bands = to_padded_matrix(
            self._rows["cells"], len(self._value("cells"))
        ).T[: self._value("band")]
        for left, right, is_candidate in self._near_pairs():
            for cells in earlier_bands:
                is_candidate &= cells[left, None] != cells[right]
                left, right, is_candidate = _drop_empty_rows_and_columns(
                    left, right, is_candidate
                )
            yield left, right, is_candidate

    def _near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left indices, right indices and a mask of the pairs whose similarity estimate does not rule out a link."""
        codes = BinaryCodes.from_table(self._rows)
        thresholds = codes.least_estimates(
            self._search.min_cosine, self._search.miss_probability / 2
        )
        queries = codes.queries()
        indices = np.arange(self._rows.num_rows)
        n_low_rows = np.count_nonzero(
            self._rows["block"].to_numpy() == self._value("low_block")
        )
        is_diagonal = self._value("low_block") == self._value("high_block")
        for start in range(0, n_low_rows, _CHUNK_ROWS):
            left = slice(start, min(start + _CHUNK_ROWS, n_low_rows))
            right = slice(start if is_diagonal else n_low_rows, None)
            is_candidate = (
                codes[left].estimators() @ queries[right].T >= thresholds[left, None]
            )
            if is_diagonal:
                is_candidate[:, :_CHUNK_ROWS] = np.triu(
                    is_candidate[:, :_CHUNK_ROWS], 1
                )
            if is_candidate.any():
                yield _drop_empty_rows_and_columns(
                    indices[left], indices[right], is_candidate
                )

    def _value(self, column: str) -> int | list[int]:
        return self._rows[column][0].as_py()


@cache
def _choose_banding(search: EmbeddingDedup, size_class: int) -> tuple[int, int]:
    def count_required_bands(n_bits: int) -> int:
        p_collision = collision_probability(search.min_cosine, n_bits)
        return (
            math.ceil(math.log(search.miss_probability / 2) / math.log1p(-p_collision))
            if n_bits
            else 1
        )

    def estimate_cost(n_bits: int) -> float:
        """Estimate the per-row cost. Shuffling a row to a tile costs about as much as comparing it with a full tile."""
        n_blocks = 2.0 ** (size_class - n_bits) / search.tile_rows
        return count_required_bands(n_bits) * (n_blocks + math.ceil(n_blocks))

    # Cells smaller than an eighth of a tile would cost more in call overhead than they save in comparisons.
    max_bits = max(size_class - (search.tile_rows // 8).bit_length() + 1, 0)
    best_bits = min(range(max_bits + 1), key=estimate_cost)
    return best_bits, count_required_bands(best_bits)


def _link_dense_clusters(encoded: DataFrame) -> DataFrame:
    members = encoded.filter(F.col("crowd") != NO_DENSE_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.sum("n_copies").alias("size"), F.min("row").alias("connected_to")
    )
    return members.join(F.broadcast(clusters), "crowd").selectExpr(
        "row", "size - n_copies AS n_links", "connected_to"
    )


def _dedup_key() -> Column:
    """Return a 128-bit hash of label and vector, so duplicates can join to their group without shuffling the vector."""
    return F.array(
        *(
            F.xxhash64(F.lit(salt), F.size("embedding"), "label", "embedding")
            for salt in range(2)
        )
    )


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return left[row_mask], right[column_mask], mask[row_mask][:, column_mask]


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the endpoints of ``edges`` (shape 2 x n) and return the minimum index in each node's component."""
    while (edges := roots[edges[:, edges[0] != edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
