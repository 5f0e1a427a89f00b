"""Near-duplicate detection with SimHash: group documents by the Hamming distance of their 64-bit fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caregraph.llm.batches import apply_text_udf
from caregraph.llm.pigeonhole import find_hamming_components
from caregraph.llm.words import (
    list_offsets,
    to_byte_buffer,
    offsets_from_sizes,
    split_words,
)
from caregraph.operators.joins import lookup_join
from caregraph.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the text's SimHash as a long. Each bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, and duplicate shingles are counted. A shorter text forms a single
    shingle. Null text and text without words have a fingerprint of zero.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the document's connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and the search is
    exact. Fingerprints are deduplicated before searching, so groups can be any size. Texts without words are
    grouped like any others. Each input row produces one output row, including duplicates and rows with a
    null id; ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input gives an empty result.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    representatives = (
        _with_representatives(docs, shingle_words, max_distance)
        .filter("row = leader")
        .selectExpr("string(row) AS key")
    )

    # A plain string join key lets the join reuse the deduplication shuffle, so texts are shuffled only once.
    keyed = docs.select(
        _row_key().cast("string").alias("key"), F.struct(F.col("*")).alias("document")
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(representatives.distinct(), "key", "left_semi")
        .select("document.*")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts the preferred row first."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``row`` key and ``fingerprint``, with the minimum key in its group as ``leader``."""
    doc_fingerprints = docs.select(
        _row_key().alias("row"),
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first")),
        "distinct-fingerprints",
    )

    members = materialize(
        distinct_fingerprints.join(
            find_hamming_components(distinct_fingerprints, max_distance), "fingerprint"
        ),
        "groups",
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(
        doc_fingerprints,
        lookup_join(members, representatives, "component").select(
            "fingerprint", "leader"
        ),
        "fingerprint",
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    words = split_words(pc.ascii_lower(texts))
    word_offsets = list_offsets(words)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = (
        np.arange(len(text_indices))
        + (word_offsets - offsets_from_sizes(n_shingles))[text_indices]
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, word_offsets[text_indices + 1]
    )

    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    buffer, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    joined_bytes = buffer.tobytes()
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_bytes[start:end], HASH_SEED) for start, end in spans),
        "<u8",
    )

    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
