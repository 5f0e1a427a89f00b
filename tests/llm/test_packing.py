"""Tests for minimum bin slack packing and the token sequences it builds from documents."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from caregraph.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_bins,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    create_df,
    to_little_endian_bytes,
    make_edge_case_documents,
)


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_df(
        spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(30))
def test_each_bin_includes_longest_remaining_piece_and_minimizes_slack(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(range(1, 31), k=11))
    for combination, n_bins in plan_bins(dict(remaining), 30):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 30
            )
            assert longest in combination and combination <= remaining
            remaining -= combination
    assert not remaining


def test_finds_exact_fits_missed_by_greedy_packing():
    assert list(plan_bins({4: 2, 3: 4}, 10)) == [(Counter([4, 3, 3]), 2)]


def test_plan_size_does_not_grow_with_piece_counts():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_bins(histogram, 256))
    assert len(plan) < 3 * 256
    assert sum(n_bins for _, n_bins in plan) == -(
        -sum(length * count for length, count in histogram.items()) // 256
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, word_level_file, library_ids
):
    rows, capacity = make_edge_case_documents(), 64
    packed_df = pack_pieces(
        split_documents(documents(spark, rows), word_level_file, capacity, end_id=1),
        capacity,
    )
    pieces = packed_df.toArrow().to_pylist()
    encoded = [
        (doc_id, [*library_ids(word_level_file, text), 1]) for doc_id, text in rows
    ]
    assert to_multiset(
        [(row["doc_id"], row["piece"], row["start"], row["ids"]) for row in pieces]
    ) == to_multiset(
        [
            (
                doc_id,
                start // capacity,
                start,
                to_little_endian_bytes(ids[start : start + capacity]),
            )
            for doc_id, ids in encoded
            for start in range(0, len(ids), capacity)
        ]
    )
    assert count_gapless_sequences(pieces, capacity) == math.ceil(
        sum(len(ids) for _, ids in encoded) / capacity
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        sequence = sequences[row["sequence_id"]]
        assert (
            sequence.ids[4 * row["offset"] : 4 * (row["offset"] + row["length"])]
            == row["ids"]
        )
        assert sequence.doc_ids[sequence.offsets.index(row["offset"])] == row["doc_id"]


def test_splits_only_documents_exceeding_capacity(spark, word_level_file):
    pieces_df = split_documents(
        documents(spark, [(3, "a a a"), (4, "a a a a")]), word_level_file, 4, end_id=1
    )
    assert to_multiset(pieces_df.drop("ids")) == to_multiset(
        [(3, 0, 0, 4), (4, 0, 0, 4), (4, 1, 4, 1)]
    )


def test_packing_skewed_lengths_is_partition_independent_and_preserves_extra_columns(
    spark,
):
    pieces_df = create_pieces_df(
        spark, [7] * 20_000 + list(range(1, 31)) * 20
    ).withColumnRenamed("tag", "offset")
    packed_df = pack_pieces(pieces_df, 30)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    count_gapless_sequences(
        packed_df.select("sequence_id", "offset", "length").toArrow().to_pylist(), 30
    )
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces_df.drop("offset")
    )
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 30)
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_pieces_df(spark, [5, length]), 10)


def test_empty_input_returns_no_sequences(spark, word_level_file):
    assert assemble_sequences(
        pack_pieces(
            split_documents(documents(spark, []), word_level_file, 8, end_id=1), 8
        )
    ).isEmpty()
