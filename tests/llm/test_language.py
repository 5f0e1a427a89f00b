"""Tests for language identification: the string kernel, kernel ridge regression and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caregraph.llm.language import (
    fit_language_model,
    compute_ngram_presence,
    normalize_rows,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_df, generate_text

# Three synthetic languages. The first two use the same letters.
SYLLABLES = {
    "ab": "ta ne ri so mu".split(),
    "ba": "at en ir os um".split(),
    "cy": "да но ми ру же".split(),
}


def create_labelled_df(spark, rows):
    return create_df(spark, rows, text=pa.string(), lang=pa.string())


def predict_languages(spark, model, texts):
    return [
        tuple(prediction)
        for (prediction,) in documents(spark, enumerate(texts))
        .select(model.predict("text"))
        .collect()
    ]


def compute_kernel_matrix(texts, other_texts):
    return (
        normalize_rows(compute_ngram_presence(pa.array(texts), 4))
        @ normalize_rows(compute_ngram_presence(pa.array(other_texts), 4)).T
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["ab"] * 900 + ["ba"] * 80 + ["cy"] * 12
    rows = [
        (generate_text(rng, rng.randint(3, 80), SYLLABLES[language]), language)
        for language in languages
    ]
    edge_cases = [
        (None, "ab"),
        ("", "ba"),
        ("123", "digits"),
        ("unlabelled", None),
        *rows[:1] * 500,
    ]
    return fit_language_model(
        create_labelled_df(spark, rows + edge_cases), max_rows=300, n_landmarks=64
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana band", "ananas", "ÑANDÚ y banana"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {
            text[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) - size + 1)
        }
        for text in padded
    ]
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngram_sets]
        for left in ngram_sets
    ]
    np.testing.assert_allclose(compute_kernel_matrix(texts, texts), expected, rtol=1e-5)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(1)
    languages = sorted(SYLLABLES) * 6
    train_texts, test_texts = (
        [generate_text(rng, 12, SYLLABLES[language]) for language in languages]
        for _ in range(2)
    )
    fitted_model = fit_language_model(
        create_labelled_df(spark, zip(train_texts, languages, strict=True)), ridge=0.5
    )
    targets = np.array(languages)[:, None] == sorted(SYLLABLES)
    expected_scores = compute_kernel_matrix(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel_matrix(train_texts, train_texts) + 0.5 * np.eye(18), targets
    )
    assert [
        score for _, score in predict_languages(spark, fitted_model, test_texts)
    ] == pytest.approx(expected_scores.max(axis=1), abs=1e-3)


def test_classifies_held_out_texts_in_frequent_and_rare_languages(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 50
    texts = [
        generate_text(rng, rng.randint(4, 300), SYLLABLES[language])
        for language in languages
    ]
    assert model.languages == ["ab", "ba", "cy"]
    assert [
        language for language, _ in predict_languages(spark, model, texts)
    ] == languages


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ½ 😀",
        "0 " * 100_000 + generate_text(random.Random(3), 50, SYLLABLES["cy"]),
    ]
    predictions = predict_languages(spark, model, texts)
    for text, (language, score) in zip(texts, predictions, strict=True):
        assert (
            (language in SYLLABLES and 0 <= score <= 1)
            if any(map(str.isalpha, text or ""))
            else language == "und"
        )
    assert predictions[0] == ("und", 0.0) and predictions[-1][0] == "cy"


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["some text"]) == [("und", 0.0)]
    assert predict_languages(spark, empty_model, []) == []


def test_duplicate_training_rows_do_not_change_model(spark):
    rng = random.Random(4)
    train_df = create_labelled_df(
        spark,
        [
            (generate_text(rng, 8, SYLLABLES[language]), language)
            for language in sorted(SYLLABLES) * 10
        ],
    )
    duplicated_df = train_df.selectExpr(
        "text", "lang", "explode(sequence(1, if(lang = 'ab', 1, 50000)))"
    )
    baseline_model = fit_language_model(train_df)
    duplicated_model = fit_language_model(duplicated_df)
    assert baseline_model.languages == duplicated_model.languages == ["ab", "ba", "cy"]
    np.testing.assert_allclose(
        baseline_model.weights, duplicated_model.weights, atol=1e-5
    )


@pytest.mark.parametrize(("max_rows", "n_learned"), [(12_000, 513), (40, 40)])
def test_language_count_is_limited_only_by_sample_size(spark, max_rows, n_learned):
    train_df = create_labelled_df(
        spark, [(f"{chr(0x4E00 + index)} text", f"l{index}") for index in range(513)]
    )
    assert len(fit_language_model(train_df, max_rows).languages) == n_learned
