"""Select documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

N-grams are hashed into buckets. A bucket's *gain* is the log-likelihood ratio of the target to the corpus,
in fixed-point thousandths, and a document's *weight* is the mean gain of its n-grams.

The sum behind that mean uses bit-sliced arithmetic (O'Neil and Quass, 1997). Bit plane ``i`` of a document
holds bit ``i`` of each bucket's count. The gains are sliced the same way, in two's complement. The exact
inner product is the sum, over all pairs of a count plane and a gain plane, of the popcount of their
bitwise AND times both place values.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import (
    broadcast_value,
    iter_slices,
    sum_over_batches,
    apply_text_udf,
    whole_text,
)
from caregraph.llm.words import Words, from_byte_buffer, to_byte_buffer, split_words
from caregraph.operators.ordered import with_row_number
from caregraph.workspace import materialize

N_BUCKETS = 10_000

# Gains, weights and scores are fixed-point integers in thousandths.
FIXED_POINT_SCALE = 1000

# Byte translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_WORD_BYTE_TABLE = np.where(np.arange(256) < 0x80, ord(" "), np.arange(256)).astype(
    np.uint8
)
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode()
_WORD_BYTE_TABLE[list(_ALPHANUMERIC_BYTES)] = list(_ALPHANUMERIC_BYTES.lower())

# Sized so that a chunk's bit planes fit in the CPU cache.
_TEXTS_PER_CHUNK = 512


@dataclass(frozen=True)
class HashedNgramFeaturizer:
    """Hashes word n-grams of length 1 to ``max_gram`` into buckets with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    n_buckets: int = N_BUCKETS
    max_gram: int = 1

    def bucket_counts(self, docs: DataFrame) -> np.ndarray:
        """Count the features per bucket over the full ``text`` of all documents."""

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            chunk_features = (
                self.locate(_tokenize(texts)) for texts in iter_slices(batch["text"])
            )
            return sum(
                np.bincount(buckets, minlength=self.n_buckets)
                for _, buckets in chunk_features
            )

        texts = docs.select(whole_text("text").alias("text"))
        return sum_over_batches(texts, count_batch, (self.n_buckets,)).astype(np.int64)

    def locate(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every feature occurrence."""
        text_indices = [words.owners]
        buckets = [self._buckets_of(words.vocabulary)[words.codes]]
        for size in range(2, self.max_gram + 1):
            starts = np.flatnonzero(
                words.owners[: 1 - size] == words.owners[size - 1 :]
            )
            ngram_words = (
                words.vocabulary.take(words.codes[starts + offset])
                for offset in range(size)
            )
            ngrams = pc.binary_join_element_wise(*ngram_words, " ").dictionary_encode()
            text_indices.append(words.owners[starts])
            buckets.append(
                self._buckets_of(ngrams.dictionary)[ngrams.indices.to_numpy()]
            )
        return np.concatenate(text_indices), np.concatenate(buckets)

    def _buckets_of(self, features: pa.StringArray) -> np.ndarray:
        checksums = map(
            zlib.crc32, features.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return np.fromiter(checksums, np.int64, len(features)) % self.n_buckets


class GainBitPlanes:
    """Signed integer gains, one per bucket, stored as two's complement bit planes. The last plane holds the sign bits."""

    def __init__(self, gains: np.ndarray):
        n_planes = int(np.abs(gains).max()).bit_length() + 1
        bits = np.pad(gains, (0, -len(gains) % 64)) >> np.arange(n_planes)[:, None] & 1
        self.planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        self.place_values = [
            *(2**bit for bit in range(n_planes - 1)),
            -(2 ** (n_planes - 1)),
        ]

    def totals(
        self, text_indices: np.ndarray, buckets: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return the sum of feature gains for each text."""
        totals = np.zeros(n_texts, np.int64)
        for count_value, plane_indices, count_planes in self._count_planes(
            text_indices, buckets
        ):
            for gain_value, gain_plane in zip(
                self.place_values, self.planes, strict=True
            ):
                popcounts = np.bitwise_count(count_planes & gain_plane).sum(
                    axis=1, dtype=np.int64
                )
                totals[plane_indices] += count_value * gain_value * popcounts
        return totals

    def _count_planes(
        self, text_indices: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each bit of the counts, yield its place value, the indices of texts that set it, and their bit planes."""
        packed_keys, counts = np.unique(
            text_indices << 32 | buckets, return_counts=True
        )
        for bit in range(int(counts.max(initial=0)).bit_length()):
            set_bits = packed_keys[counts >> bit & 1 == 1]
            is_first = np.diff(set_bits >> 32, prepend=-1) > 0
            planes = np.zeros((is_first.sum(), self.planes.shape[1]), np.uint64)
            flat_indices = (is_first.cumsum() - 1) * planes.shape[1] + (
                set_bits % 2**32 >> 6
            )
            np.add.at(
                planes.ravel(),
                flat_indices,
                np.uint64(1) << (set_bits & 63).astype(np.uint64),
            )
            yield 2**bit, set_bits[is_first] >> 32, planes


@dataclass(frozen=True)
class ImportanceModel:
    """A featurizer and the gain (log-likelihood ratio) of each of its buckets."""

    features: HashedNgramFeaturizer
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain over the full text.

        Null texts and texts without words have weight 0. Each input row yields one output row, including
        duplicates and null ids. Other columns are ignored, and empty input gives empty output. Requires no shuffle.
        """
        featurizer = self.features
        broadcast_planes = broadcast_value(GainBitPlanes(self.gains))

        def compute_weights(texts: pa.StringArray) -> pa.StructArray:
            words = _tokenize(texts)
            text_indices, buckets = featurizer.locate(words)
            n_features = np.bincount(text_indices, minlength=len(texts))
            weights = broadcast_planes.value.totals(
                text_indices, buckets, len(texts)
            ) // np.maximum(n_features, 1)
            return pa.StructArray.from_arrays(
                [words.sizes, n_features, weights], ["n_words", "n_features", "weight"]
            )

        schema = "n_words long, n_features long, weight long"
        weight_struct = apply_text_udf(
            compute_weights, schema, "text", max_rows=_TEXTS_PER_CHUNK
        )
        return docs.select("doc_id", weight_struct.alias("weighed")).select(
            "doc_id", "weighed.*"
        )


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    featurizer: HashedNgramFeaturizer = HashedNgramFeaturizer(),
) -> ImportanceModel:
    """Fit bucket gains from all texts in ``target`` and ``docs``. Uses add-one smoothing, so either may be empty."""
    corpus_counts, target_counts = (
        (featurizer.bucket_counts(df) + 1).tolist() for df in (docs, target)
    )
    n_corpus = float(sum(corpus_counts))
    n_target = float(sum(target_counts))
    ratios = (
        target_count * n_corpus / (corpus_count * n_target)
        for corpus_count, target_count in zip(corpus_counts, target_counts, strict=True)
    )
    return ImportanceModel(
        featurizer,
        np.array([math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def resample(
    weighted_docs: DataFrame, percent: int, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add a ``score`` to the output of :meth:`ImportanceModel.weigh`, and a ``rank`` to the sampled rows.

    The score is the weight plus Gumbel noise that depends only on ``seed`` and the id, so taking the top scores
    samples without replacement. The sample size is ``percent`` percent of the documents with at least
    ``min_words`` words, rounded down. Ranks start at 1, and ties go to the smaller id. Duplicate rows are all
    eligible and get adjacent ranks. Rows with a null id have a null score and are not eligible.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie from 0 to 100")
    columns = ["doc_id", "n_words", "n_features", "weight"]
    scored = materialize(
        weighted_docs.select(
            *columns, (F.col("weight") + _gumbel_noise(seed)).alias("score")
        ),
        "scores",
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()

    # Safe to collect: scores are logarithms in thousandths, so there are at most tens of thousands of distinct values.
    histogram = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    counts = histogram["count"].to_numpy()
    sample_size = percent * int(counts.sum()) // 100
    n_higher = counts.cumsum() - counts
    rank_offsets = pa.table({"score": histogram["score"], "n_higher": n_higher}).filter(
        n_higher < sample_size
    )
    if not sample_size:
        return scored.withColumn("rank", F.lit(None).cast("long"))

    is_candidate = is_eligible & (F.col("score") >= rank_offsets["score"][-1].as_py())
    numbered = with_row_number(scored.filter(is_candidate), ["score"], columns, "place")
    rank = F.col("n_higher") + F.col("place")
    ranked = numbered.join(
        F.broadcast(scored.sparkSession.createDataFrame(rank_offsets)), "score"
    )
    ranked = ranked.select(
        *scored.columns, F.when(rank <= sample_size, rank).alias("rank")
    )
    return ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)


def _tokenize(texts: pa.StringArray) -> Words:
    content, offsets = to_byte_buffer(texts)
    return Words.of(
        split_words(from_byte_buffer(_WORD_BYTE_TABLE[content], offsets, pa.string()))
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
