"""Interpretable quality filtering with threshold rules on document-level statistics, learned from labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import apply_text_udf
from caregraph.llm.decision_lists import Rule, first_matching_rule, learn_rules
from caregraph.llm.samples import hash_uniform, sample_labelled_texts
from caregraph.llm.words import (
    Words,
    filter_list_items,
    to_byte_buffer,
    offsets_from_sizes,
    split_words,
)

MAX_TRAINING_ROWS = 30_000

# False rejections are the costlier error, so thresholds stay this many standard deviations away from good documents.
_MARGIN = 2.0

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper_words",
    "n_letterless_words",
    "n_exclamations",
    "n_digits",
)

# Ratio features available to the rules, as (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
}


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All are zero for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words in any trigram that occurs more than once, and ``n_echo_words``
    counts words equal to the previous word.
    """
    return apply_text_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS), text
    )


@dataclass(frozen=True)
class QualityFilter:
    """Rejects documents that fail the base thresholds or match any of the ``rules``."""

    rules: Sequence[Rule] = ()
    min_words: int = 50
    max_repeat_percent: int = 50

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> "QualityFilter":
        """Return a filter with the same base thresholds and rules learned from up to ``max_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1 for a good document, 0 for a bad one); see
        :func:`sample_labelled_texts` for null and duplicate handling. Training uses only documents that pass
        the base thresholds, since the rest are rejected anyway. No rules are learned unless both classes remain.
        """
        sample = sample_labelled_texts(docs, labels, max_rows)
        with_counts = sample.select(
            "label",
            hash_uniform("text").alias("order"),
            compute_text_statistics("text").alias("counts"),
        )
        features = _build_features(F.col("counts"))
        table = (
            with_counts.withColumns(
                {**features, "fails": self._fails_base(F.col("counts"))}
            )
            .drop("counts")
            .toArrow()
        )
        table = table.filter(pc.invert(table["fails"])).sort_by("order")
        rules = learn_rules(
            {name: table[name].to_numpy() for name in features},
            ~table["label"].to_numpy(),
            _MARGIN,
        )
        return QualityFilter(rules, self.min_words, self.max_repeat_percent)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``COUNT_FIELDS``, ``base_failed``, the first matching ``rule``, and ``kept``.

        Null or empty text fails the minimum word count. Each input row produces one output row, including
        duplicates and rows with a null id. Other columns are ignored, and empty input gives an empty result.
        """
        counts = F.col("counts")
        return docs.select(
            "doc_id", compute_text_statistics("text").alias("counts")
        ).select(
            "doc_id",
            "counts.*",
            self._fails_base(counts).alias("base_failed"),
            first_matching_rule(self.rules, _build_features(counts)).alias("rule"),
            self._keeps(counts).alias("kept"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving all columns regardless of name. Does not shuffle."""
        return docs.filter(self._keeps(compute_text_statistics("text")))

    def _fails_base(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive

    def _keeps(self, counts: Column) -> Column:
        return (
            ~self._fails_base(counts)
            & first_matching_rule(self.rules, _build_features(counts)).isNull()
        )


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_counts(texts: pa.StringArray) -> pa.StructArray:
    words = Words.of(split_words(texts))
    all_lines = pc.split_pattern(texts, "\n")
    lines = Words.of(
        filter_list_items(
            all_lines, pc.not_equal(pc.ascii_trim_whitespace(all_lines.flatten()), "")
        )
    )
    equals_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    counts = {
        "n_words": words.sizes,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(_count_bytes(words.vocabulary, b"#*$%&|<>")),
        "n_dup_lines": lines.sizes - lines.frequencies()[0].sizes,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": lines.sizes,
        "n_echo_words": np.bincount(
            words.owners[1:][equals_previous], minlength=len(texts)
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.sizes
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_exclamations": words.total(_count_bytes(words.vocabulary, b"!")),
        "n_digits": words.total(_count_bytes(words.vocabulary, b"0123456789")),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_bytes(strings: pa.StringArray, target_bytes: bytes) -> np.ndarray:
    buffer, offsets = to_byte_buffer(strings)
    return np.diff(
        offsets_from_sizes(np.isin(np.arange(256), list(target_bytes))[buffer])[offsets]
    )


def _count_repeat_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that belong to a repeated n-gram.

    N-grams are compared exactly: each id starts as the text index and is dictionary-encoded with each word in turn.
    """
    starts = np.flatnonzero(
        np.arange(len(words.codes)) + ngram_size <= words.offsets[words.owners + 1]
    )
    ngram_ids = words.owners[starts]
    for position in range(ngram_size):
        packed_keys = ngram_ids.astype(np.int64) << 32 | words.codes[starts + position]
        ngram_ids = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.sizes))
