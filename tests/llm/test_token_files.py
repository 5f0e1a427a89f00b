"""Tests for token file contents, Parquet layout and selective reads."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caregraph.llm.token_files import TokenEncoding, write_token_files
from tests.helpers import to_multiset, collect_tuples
from tests.llm.corpora import documents, make_edge_case_documents

ROWS = make_edge_case_documents()[::-1]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request):
    return TokenEncoding(
        request.param, row_group_bytes=2_000, page_bytes=500, page_rows=8
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, byte_level_file, layout):
    output_dir = str(tmp_path_factory.mktemp("corpus") / "tokens")
    return write_token_files(
        documents(spark, ROWS),
        output_dir,
        byte_level_file,
        end_id=0,
        layout=layout,
        n_shards=4,
    )


def list_shard_files(token_files):
    return sorted(Path(token_files.folder, "tokens").glob("*.parquet"))


def test_stores_all_token_ids_in_doc_id_order(stored, byte_level_file, library_ids):
    rows = stored.documents().orderBy("start").collect()
    expected = [
        (doc_id, (*library_ids(byte_level_file, text), 0)) for doc_id, text in ROWS
    ]
    assert to_multiset([(row.doc_id, tuple(row.ids)) for row in rows]) == to_multiset(
        expected
    )
    assert [row.n_tokens for row in rows] == [len(row.ids) for row in rows]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in ROWS),
        key=lambda doc_id: -1 if doc_id is None else doc_id,
    )
    assert [row.doc_id for row in rows] == sorted_doc_ids
    assert [
        doc_id
        for path in list_shard_files(stored)
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == sorted_doc_ids


def test_files_use_configured_encoding_small_row_groups_and_page_indexes(
    stored, layout
):
    footers = [pq.read_metadata(path) for path in list_shard_files(stored)]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert len(footers) == 4 and len(row_groups) > 4
    largest_chunk = max(
        (group.column(4) for group in row_groups), key=lambda chunk: chunk.num_values
    )
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        layout.encoding
    ] in largest_chunk.encodings
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_metadata_reads_use_predicate_pushdown_and_column_pruning(stored, capsys):
    filtered_df = stored.metadata().filter("doc_id = 4")
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,4)" in plan and "ids:" not in plan
    assert collect_tuples(filtered_df.select("n_tokens")) == [(2,)]


def test_reads_arbitrary_token_ranges(stored):
    stream = [
        token
        for row in stored.documents().orderBy("start").collect()
        for token in row.ids
    ]
    for start, stop in [
        (5, 5),
        (3, 40),
        (900, 950),
        (1_000, len(stream) - 7),
        (len(stream), len(stream) + 9),
    ]:
        slices = sorted(
            stored.token_range(start, stop).collect(), key=lambda row: row.start
        )
        assert [token for row in slices for token in row.ids] == stream[start:stop]


def test_does_not_overwrite_existing_corpus(spark, stored, byte_level_file):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []), stored.folder, byte_level_file, end_id=0
        )


def test_empty_input_writes_empty_files(spark, tmp_path, byte_level_file):
    token_files = write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), byte_level_file, end_id=0
    )
    assert (
        token_files.documents().isEmpty() and token_files.token_range(0, 10).isEmpty()
    )
