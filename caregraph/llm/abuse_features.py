"""Dense features for abuse detection: lexicon densities, second-person usage, capitalization and obfuscation."""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import (
    map_batches,
    broadcast_value,
    iter_slices,
    apply_text_udf,
)
from caregraph.llm.words import Words, to_list_array, to_numpy, split_words

# Seed lexicon of common English, German, French and Spanish insults, for when labeled data is scarce.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
    "arschloch",
    "dummkopf",
    "mistkerl",
    "trottel",
    "vollidiot",
    "abruti",
    "connard",
    "crétin",
    "imbécile",
    "salaud",
    "cabrón",
    "estúpido",
    "gilipollas",
    "idiota",
    "imbécil",
)

# Second-person words in the same languages.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
    "eres",
)

STEM_LENGTHS = (4, 5, 6, 7)

# Minimum term weight for each learned lexicon tier, from weak to near-certain indicators of abuse.
TIER_THRESHOLDS = {"weak": 0.3, "fair": 0.5, "strong": 0.75}

FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("insult", *TIER_THRESHOLDS)
        for measure in ("density", "variety")
    ),
    "evidence",
    "top_weight",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

_MIN_PRECISION = 0.7
_MAX_VOTES = 3
_INSULT_WEIGHT = 0.8
_STRIP_CHARS = string.punctuation + "«»“”„‘’…¡¿"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-'’")
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"\pL[013457@$!*]+\pL|^[013457]\pL\pL\pL|\pL[._-]\pL[._-]\pL|{_REPEATED_LETTER_PATTERN}"


@dataclass(frozen=True)
class Lexicon:
    """Known ``insults`` and learned terms with ``weights`` from 0 to 1. Terms ending in ``*`` are stems."""

    weights: Mapping[str, float]
    insults: Sequence[str] = INSULTS

    def features(self, text: Column | str) -> Column:
        """Compute the ``FEATURES`` array over the full text. Null or empty text yields all zeros."""
        weights = pa.array(self.weights.values(), pa.float64())
        lexicon_bc = broadcast_value(
            (
                pa.array(self.weights.keys(), pa.string()),
                weights,
                pa.array(self.insults, pa.string()),
            )
        )
        return apply_text_udf(
            lambda texts: _compute_features(texts, *lexicon_bc.value),
            "array<double>",
            text,
        )


def learn_term_weights(sample_df: DataFrame, n_folds: int) -> list[dict[str, float]]:
    """Learn term weights with each fold held out in turn, followed by weights from the full sample.

    ``sample_df`` must have ``text``, ``label`` and ``fold`` columns. A term's weight is the Wilson lower
    bound on the fraction of texts containing it that are toxic. For a stem, a text counts once per distinct
    word with that stem, up to three times. All terms that reach the lowest of the ``TIER_THRESHOLDS`` are
    returned, so the result size is bounded by the toxic texts in the sample.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["fold"].to_numpy() + n_folds * to_numpy(batch["label"])
            for texts in iter_slices(batch["text"]):
                text_terms, n_words = _count_terms_per_text(texts)
                bin_indices = (
                    text_terms.codes.astype(np.int64) * 2 * n_folds
                    + group_ids[text_terms.owners]
                )
                votes = np.bincount(
                    bin_indices,
                    np.minimum(n_words, _MAX_VOTES),
                    len(text_terms.vocabulary) * 2 * n_folds,
                )
                counts = votes.astype(np.int64).reshape(-1, 2 * n_folds)
                yield pa.record_batch(
                    [text_terms.vocabulary, *counts.T],
                    names=["term", *clean_cols, *toxic_cols],
                )
                group_ids = group_ids[len(texts) :]

    def compute_out_of_fold_weight(fold: int) -> Column:
        n_clean, n_toxic = (
            sum(map(F.col, names[:fold] + names[fold + 1 :]))
            for names in (clean_cols, toxic_cols)
        )
        n_texts = n_clean + n_toxic
        wilson_bound = (
            n_toxic + 2 - 2 * F.sqrt(F.try_divide(n_toxic * n_clean, n_texts) + 1)
        ) / (n_texts + 4)
        return F.when(
            (n_toxic >= _MIN_PRECISION * n_texts)
            & (wilson_bound >= min(TIER_THRESHOLDS.values())),
            wilson_bound,
        )

    clean_cols, toxic_cols = (
        [f"{label}_{fold}" for fold in range(n_folds)] for label in ("clean", "toxic")
    )
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in clean_cols + toxic_cols)]
    )
    term_weights = (
        map_batches(sample_df, count_terms, schema)
        .filter(F.col("term") != "")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in clean_cols + toxic_cols))
        .filter(sum(map(F.col, toxic_cols)) > 1)
        .select(
            "term",
            F.array(*map(compute_out_of_fold_weight, range(n_folds + 1))).alias(
                "weights"
            ),
        )
        .filter(F.array_max("weights").isNotNull())
        .collect()
    )
    return [
        {term: weights[fold] for term, weights in term_weights if weights[fold]}
        for fold in range(n_folds + 1)
    ]


def _normalize_words(words: pa.StringArray) -> tuple[pa.StringArray, pa.BooleanArray]:
    """Lowercase, strip surrounding punctuation and deobfuscate each word. Also return a mask of obfuscated words."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    needs_rewrite = pc.or_(
        is_obfuscated,
        pc.or_(pc.match_substring(trimmed, "'"), pc.match_substring(trimmed, "’")),
    )
    to_rewrite = trimmed.filter(needs_rewrite).to_pylist()
    rewritten = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in to_rewrite
    ]
    return (
        pc.replace_with_mask(trimmed, needs_rewrite, pa.array(rewritten, pa.string())),
        is_obfuscated,
    )


def _expand_with_stems(forms: pa.StringArray) -> list[pa.StringArray]:
    """Return the word forms plus one array of stems per stem length. Forms that are too short get an empty stem."""
    form_lengths = pc.utf8_length(forms)

    def get_stems(length: int) -> pa.StringArray:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms, 0, length), "*", ""
        )
        return pc.if_else(pc.greater(form_lengths, length), stems, "")

    return [forms, *map(get_stems, STEM_LENGTHS)]


def _count_terms_per_text(texts: pa.StringArray) -> tuple[Words, np.ndarray]:
    """Return each text's distinct terms and the number of distinct words in that text matching each term."""
    words = Words.of(split_words(texts))
    encoded_forms = _normalize_words(words.vocabulary)[0].dictionary_encode()
    forms, _ = Words(
        encoded_forms.dictionary,
        encoded_forms.indices.to_numpy()[words.codes],
        words.offsets,
    ).frequencies()
    variants = _expand_with_stems(forms.vocabulary)
    terms = pa.concat_arrays(variants).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(len(variants), -1).T[forms.codes].ravel()
    return Words(terms.dictionary, codes, len(variants) * forms.offsets).frequencies()


def _compute_features(
    texts: pa.StringArray,
    terms: pa.StringArray,
    weights: pa.Array,
    insults: pa.StringArray,
) -> pa.ListArray:
    words = Words.of(split_words(texts))
    forms, is_obfuscated = _normalize_words(words.vocabulary)
    variants = _expand_with_stems(forms)
    variant_weights = (
        weights.take(pc.index_in(pa.concat_arrays(variants), value_set=terms))
        .fill_null(0)
        .to_numpy()
    )
    form_weights = variant_weights.reshape(len(variants), -1).max(axis=0)
    is_insult = to_numpy(pc.is_in(forms, value_set=insults))
    is_second_person = to_numpy(
        pc.is_in(forms, value_set=pa.array(SECOND_PERSON_PRONOUNS))
    )
    scores = np.maximum(form_weights, _INSULT_WEIGHT * is_insult)

    # Map all spellings of a lexicon word to the dictionary code of its first spelling.
    matched_codes = np.flatnonzero(scores)
    canonical_codes = np.zeros(len(forms), np.int32)
    canonical_codes[matched_codes] = matched_codes[
        pc.index_in(
            forms.take(matched_codes), value_set=forms.take(matched_codes)
        ).to_numpy()
    ]
    hit_positions = np.flatnonzero(scores[words.codes])
    hits = Words(
        forms,
        canonical_codes[words.codes[hit_positions]],
        np.searchsorted(hit_positions, words.offsets),
    )
    distinct_hits, _ = hits.frequencies()
    n_words = np.maximum(words.sizes, 1)
    features = {
        # Chance matches grow with the square root of text length. Cubing the scores downweights weak terms.
        "evidence": distinct_hits.total(scores**3) / np.sqrt(n_words),
        "top_weight": _max_per_text(hits, form_weights[hits.codes]),
        "second_person_rate": words.total(is_second_person) / n_words,
        "second_person_proximity": _max_per_text(
            hits,
            scores[hits.codes]
            / _distances_to_nearest_marked(words, hit_positions, is_second_person),
        ),
        "capitals_rate": words.total(pc.utf8_is_upper(words.vocabulary)) / n_words,
        "punctuation_rate": sum(
            words.total(pc.count_substring(words.vocabulary, char)) for char in "!?"
        )
        / n_words,
        "obfuscation_rate": words.total(is_obfuscated) / n_words,
        "log_words": np.log(n_words),
    }
    for lexicon, in_lexicon in {
        "insult": is_insult,
        **{
            tier: form_weights >= threshold
            for tier, threshold in TIER_THRESHOLDS.items()
        },
    }.items():
        features[f"{lexicon}_density"] = hits.total(in_lexicon) / n_words
        features[f"{lexicon}_variety"] = distinct_hits.total(in_lexicon)
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(float)
    return to_list_array(len(FEATURES) * np.arange(len(texts) + 1), matrix.ravel())


def _max_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Return the maximum of the per-word ``values`` for each text, defaulting to zero."""
    max_values = np.zeros(len(words.sizes))
    np.maximum.at(max_values, words.owners, values)
    return max_values


def _distances_to_nearest_marked(
    words: Words, positions: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    """Return the word distance from each position to the nearest marked word in its text, or infinity if none."""
    marked_positions = np.flatnonzero(is_marked[words.codes])
    if not len(marked_positions):
        return np.full(len(positions), np.inf)
    neighbours = marked_positions.take(
        np.searchsorted(marked_positions, positions) - np.array([[1], [0]]), mode="clip"
    )
    distances = np.where(
        words.owners[neighbours] == words.owners[positions],
        np.abs(neighbours - positions),
        np.inf,
    )
    return np.maximum(distances.min(axis=0), 1)
