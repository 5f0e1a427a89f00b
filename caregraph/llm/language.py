"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The kernel of two texts is the number of character n-grams they share, up to a maximum length, normalized
so that self-similarity is 1. N-grams are hashed into a fixed number of buckets. A one-vs-rest ridge
regression is fitted per language on the kernel values against a small set of landmark texts
(the Nystroem method), so neither training nor inference compares all pairs of texts.
"""

from collections.abc import Sequence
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
from caregraph.llm.samples import hash_uniform
from caregraph.llm.words import to_numpy
from caregraph.operators.joins import lookup_join
from caregraph.operators.ranking import top_k
from caregraph.workspace import materialize

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 12_000
N_LANDMARKS = 256

_HASH_BITS = 16
_N_BUCKETS = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CHUNK = 64
_MIN_LANDMARKS_PER_LANGUAGE = 2


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights[bucket, language]`` are the landmarks' n-gram features times their coefficients.

    Precomputing this product gives the same outputs as evaluating each text's kernel against every landmark.
    """

    languages: Sequence[str]
    weights: np.ndarray
    max_gram: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``language`` of the full text and its ``score`` from 0 to 1.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the model has
        no languages. Ties go to the language that sorts first. The result depends only on the text, so
        duplicate rows, other columns and empty tables need no special handling.
        """
        broadcast_model = broadcast_value(self)
        schema = "language string, score double"
        return apply_text_udf(
            lambda texts: broadcast_model.value._predict(texts),
            schema,
            text,
            max_rows=_TEXTS_PER_CHUNK,
        )

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL"))
        if self.languages:
            outputs = (
                normalize_rows(
                    compute_ngram_presence(texts.filter(has_letter), self.max_gram)
                )
                @ self.weights
            )
            predictions[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores.round(5)], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = N_LANDMARKS,
    max_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_rows`` distinct documents.

    The sample and the landmarks are balanced across languages so that rare ones are not underrepresented.
    Rows with a null language or no letters are dropped, duplicates count once, and other columns are
    ignored. Empty input gives a model with no languages. The number of languages is bounded only by
    ``max_rows``, and each adds 256 KiB to the model.
    """
    labelled = docs.select("lang", whole_text("text").alias("text"))
    sample = _balanced_sample(
        labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")),
        max_rows,
    )
    n_languages = sample.filter("place = 1").count()

    def pack_ngram_presence(texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            map(bytes, np.packbits(compute_ngram_presence(texts, max_gram), axis=1)),
            pa.binary(),
        )

    landmarks_per_language = max(
        n_landmarks // max(n_languages, 1), _MIN_LANDMARKS_PER_LANGUAGE
    )
    ngram_bitmap = apply_text_udf(
        pack_ngram_presence, "binary", "text", max_rows=_TEXTS_PER_CHUNK
    )
    landmark_rows = sorted(
        sample.filter(F.col("place") <= landmarks_per_language)
        .select("lang", ngram_bitmap.alias("grams"))
        .collect()
    )
    languages = sorted({row.lang for row in landmark_rows})
    landmarks = np.frombuffer(
        b"".join(row.grams for row in landmark_rows), np.uint8
    ).reshape(len(landmark_rows), _N_BUCKETS // 8)
    if not languages:
        return LanguageModel(languages, np.zeros((_N_BUCKETS, 0), np.float32), max_gram)

    gram_matrix, rhs = np.hsplit(
        _compute_normal_equations(sample, landmarks, languages, max_gram),
        [len(landmarks)],
    )
    basis = normalize_rows(np.unpackbits(landmarks, axis=1))
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * (basis @ basis.T), rhs, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32), max_gram)


def compute_ngram_presence(texts: pa.StringArray, max_gram: int) -> np.ndarray:
    """Return a binary text-by-bucket matrix of hashed, lowercased n-grams of up to ``max_gram`` characters."""
    presence = np.zeros((len(texts), _N_BUCKETS), np.uint8)
    for buckets, text in zip(presence, pc.utf8_lower(texts).to_pylist(), strict=True):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_gram):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            buckets[hashes >> 32 - _HASH_BITS] = 1
    return presence


def normalize_rows(presence: np.ndarray) -> np.ndarray:
    """L2-normalize binary rows so that their inner products are the kernel values."""
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return presence * (1 / np.sqrt(ngram_counts))[:, None]


def _balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, stratified by language, with a random rank per language as ``place``.

    Sampling runs on text hashes (``lot``), so duplicates count once and only the selected texts are shuffled.
    """
    labelled = labelled.withColumn("lot", hash_uniform("text"))
    text_hashes = materialize(
        labelled.select("lang", "lot").distinct(), "language-lots"
    )
    language_sizes = materialize(
        text_hashes.groupBy("lang").agg(F.count("*").alias("n_texts")), "language-sizes"
    )
    quota = max(max_rows // max(language_sizes.count(), 1), 1)

    # Downsample first to keep the per-language sort small.
    downsampled = lookup_join(text_hashes, language_sizes, "lang").filter(
        F.col("lot") * F.col("n_texts") < 2 * quota + 100
    )
    selected = (
        top_k(downsampled, ["lang"], ["lot"], quota)
        .orderBy("place", F.desc("n_texts"), "lang")
        .limit(max_rows)
    )
    texts = labelled.join(F.broadcast(selected), ["lang", "lot"]).select(
        "lang", "text", "place"
    )
    return materialize(texts.distinct(), "language-sample")


def _compute_normal_equations(
    sample: DataFrame, landmarks: np.ndarray, languages: list[str], max_gram: int
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where K is the sample-by-landmark kernel matrix and Y the one-hot language labels."""
    broadcast_landmarks = broadcast_value(landmarks)

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        basis = normalize_rows(np.unpackbits(broadcast_landmarks.value, axis=1))
        chunks = iter_slices(batch["text"], max_rows=_TEXTS_PER_CHUNK)
        kernels = np.vstack(
            [
                normalize_rows(compute_ngram_presence(texts, max_gram)) @ basis.T
                for texts in chunks
            ]
        ).astype(float)
        one_hot_labels = to_numpy(batch["lang"])[:, None] == np.array(languages, object)
        return kernels.T @ np.hstack([kernels, one_hot_labels])

    return sum_over_batches(
        sample,
        compute_batch_products,
        (len(landmarks), len(landmarks) + len(languages)),
    )
