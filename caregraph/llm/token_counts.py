"""Compute token counts without materializing token ids.

A tokenizer splits each pre-token into subword pieces independently. Piece counts are therefore computed once
per distinct pre-token in the corpus, joined to the per-document frequencies, and summed per document.

The join is split in two to handle skew. The most frequent pre-tokens, which would be its hot keys and most of
its rows, are broadcast and joined map-side. Only the rare ones are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import (
    apply_arrow_udf,
    map_batches,
    broadcast_value,
    iter_slices,
    apply_text_udf,
    whole_text,
)
from caregraph.llm.segments import TOKENIZING_SLICE_BYTES
from caregraph.llm.tokenizing import BatchTokenizer
from caregraph.llm.words import to_list_array, offsets_from_sizes
from caregraph.operators.joins import lookup_join
from caregraph.workspace import materialize

# Together these limits cap the broadcast size at 32 MiB.
MAX_FREQUENT_PRETOKENS = 2**18
_MAX_FREQUENT_BYTES = 128

_SKEW_SAMPLE_DOCUMENTS = 20_000
_PARTIAL_COUNTS_SCHEMA = "struct<n_bytes: long, n_tokens: long, rare: array<struct<pretoken: string, frequency: int>>>"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_frequent: int = MAX_FREQUENT_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and the exact ``n_tokens`` of each full text, adding no special tokens.

    An added token that appears in a text counts as one token. A null or empty text has zero bytes and tokens.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.

    Up to ``max_frequent`` pre-tokens are broadcast. The selection affects the query plan but never the counts.
    """
    tokenizer = broadcast_value(BatchTokenizer.from_file(tokenizer_file))
    frequent_pretokens = broadcast_value(
        _with_piece_counts(
            _find_frequent_pretokens(docs, tokenizer, max_frequent), tokenizer
        ).toArrow()
    )

    def count_batch(texts: pa.StringArray) -> pa.StructArray:
        return _compute_partial_counts(texts, tokenizer.value, frequent_pretokens.value)

    partial_counts = docs.select(
        "doc_id",
        apply_text_udf(
            count_batch, _PARTIAL_COUNTS_SCHEMA, "text", TOKENIZING_SLICE_BYTES
        ).alias("tally"),
    )
    partial_counts = materialize(
        partial_counts.select(
            "doc_id", "tally.*", F.monotonically_increasing_id().alias("row")
        ),
        "tallies",
    )

    rare_frequencies = partial_counts.select("row", F.inline("rare"))
    piece_counts = _with_piece_counts(
        rare_frequencies.select("pretoken").distinct(), tokenizer
    )
    rare_token_counts = (
        lookup_join(rare_frequencies, piece_counts, "pretoken")
        .groupBy("row")
        .agg(
            F.sum(F.col("frequency").cast("long") * F.col("n_pieces")).alias(
                "rare_tokens"
            )
        )
    )
    counts = partial_counts.join(rare_token_counts, "row", "left")
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _with_piece_counts(
    pretokens: DataFrame, tokenizer: Broadcast[BatchTokenizer]
) -> DataFrame:
    n_pieces = apply_arrow_udf(
        lambda batch: tokenizer.value.count_pieces(batch), "int", "pretoken"
    )
    return pretokens.select("pretoken", n_pieces.alias("n_pieces"))


def _find_frequent_pretokens(
    docs: DataFrame, tokenizer: Broadcast[BatchTokenizer], max_frequent: int
) -> DataFrame:
    """Estimate the join's hot keys from a random sample of rows, similar to Spark's range partitioning."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], TOKENIZING_SLICE_BYTES):
                doc_pretokens, _ = tokenizer.value.pretokens(texts).frequencies()
                yield pa.record_batch(
                    {
                        "pretoken": doc_pretokens.vocabulary,
                        "n_documents": np.bincount(doc_pretokens.codes),
                    }
                )

    sample = docs.select("text").sample(
        _SKEW_SAMPLE_DOCUMENTS / max(docs.count(), _SKEW_SAMPLE_DOCUMENTS), seed=0
    )
    sample = sample.select(whole_text("text").alias("text"))
    return (
        map_batches(sample, count_documents, "pretoken string, n_documents long")
        .filter(F.octet_length("pretoken") <= _MAX_FREQUENT_BYTES)
        .groupBy("pretoken")
        .agg(F.sum("n_documents").alias("n_documents"))
        .filter("n_documents > 1")
        .orderBy(F.desc("n_documents"), "pretoken")
        .limit(max_frequent)
    )


def _compute_partial_counts(
    texts: pa.StringArray, tokenizer: BatchTokenizer, frequent_pretokens: pa.Table
) -> pa.StructArray:
    """Return each text's byte size, token count from frequent pre-tokens, and rare pre-token frequencies."""
    doc_pretokens, frequencies = tokenizer.pretokens(texts).frequencies()
    vocab_piece_counts = frequent_pretokens["n_pieces"].take(
        pc.index_in(doc_pretokens.vocabulary, value_set=frequent_pretokens["pretoken"])
    )
    n_pieces = vocab_piece_counts.fill_null(-1).to_numpy()[doc_pretokens.codes]
    is_rare = n_pieces < 0
    n_tokens = np.diff(
        offsets_from_sizes(np.where(is_rare, 0, n_pieces * frequencies))[
            doc_pretokens.offsets
        ]
    )
    rare_frequencies = pa.StructArray.from_arrays(
        [
            doc_pretokens.vocabulary.take(doc_pretokens.codes[is_rare]),
            frequencies[is_rare].astype(np.int32),
        ],
        ["pretoken", "frequency"],
    )
    return pa.StructArray.from_arrays(
        [
            pc.binary_length(texts).cast(pa.int64()),
            n_tokens,
            to_list_array(
                offsets_from_sizes(is_rare)[doc_pretokens.offsets], rare_frequencies
            ),
        ],
        ["n_bytes", "n_tokens", "rare"],
    )
