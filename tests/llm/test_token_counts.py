"""Test token counts against the encoding lengths from the reference tokenizer library."""

import pytest

from caregraph.llm.token_counts import MAX_FREQUENT_PRETOKENS, count_tokens
from tests.helpers import to_multiset
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.mark.parametrize("max_frequent", [0, MAX_FREQUENT_PRETOKENS])
def test_counts_are_exact_regardless_of_broadcast_size(
    spark, tokenizer_file, library_ids, max_frequent
):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(tokenizer_file, text)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), tokenizer_file, max_frequent)
    ) == to_multiset(expected)


def test_empty_input_returns_no_counts(spark, byte_level_file):
    assert count_tokens(documents(spark, []), byte_level_file).collect() == []


def test_input_with_only_null_or_empty_texts_has_zero_tokens(spark, byte_level_file):
    assert to_multiset(
        count_tokens(documents(spark, [(1, None), (2, "")]), byte_level_file)
    ) == to_multiset([(1, 0, 0), (2, 0, 0)])
