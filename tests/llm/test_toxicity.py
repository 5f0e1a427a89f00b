"""Tests for abuse features and the calibrated toxicity model. All insults are synthetic test data."""

import math
import random
from collections import Counter
from itertools import islice, product

import pyarrow as pa
import pytest

from caregraph.llm.abuse_features import FEATURES, Lexicon, learn_term_weights
from caregraph.llm.toxicity import THRESHOLD, fit_toxicity_model
from tests.helpers import to_multiset, collect_tuples
from tests.llm.corpora import (
    documents,
    create_df,
    create_labels_df,
    make_edge_case_documents,
    generate_text,
)

SYNTHETIC_TOXIC_WORDS = ("zorgling", "zorgface", "blarf")


def generate_synthetic_corpus(seed, n_texts):
    """Generate (doc_id, text) rows where every fifth text contains toxic words absent from the built-in lists."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_texts):
        words = generate_text(rng, rng.randint(40, 150)).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(SYNTHETIC_TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
    return rows


def collect_features(spark, lexicon, texts):
    rows = collect_tuples(
        documents(spark, enumerate(texts)).select(lexicon.features("text"))
    )
    return [
        {name: value for name, value in zip(FEATURES, values, strict=True) if value}
        for (values,) in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_synthetic_corpus(seed=0, n_texts=400)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    return fit_toxicity_model(
        documents(spark, [*rows, *rows[:2] * 50, (900, None), (None, "no id")]),
        create_labels_df(spark, [*labels, (900, 0), (1, None), (None, 1), (901, 1)]),
        n_trees=4,
    )


def test_features_match_expected_values(spark):
    texts = ["You are a L0SER, 1diot idiooot!?", "Zorgish zorg", "you", None, " "]
    abusive, learned, second_person, *empty = collect_features(
        spark, Lexicon({"zorg*": 0.6}), texts
    )
    assert abusive == pytest.approx(
        {
            "insult_density": 3 / 6,
            "evidence": 2 * 0.8**3 / 6**0.5,
            "insult_variety": 2,
            "second_person_rate": 1 / 6,
            "second_person_proximity": 0.8 / 3,
            "capitals_rate": 1 / 6,
            "punctuation_rate": 2 / 6,
            "obfuscation_rate": 3 / 6,
            "log_words": math.log(6),
        }
    )
    tier_features = {
        "weak_density": 0.5,
        "weak_variety": 1,
        "fair_density": 0.5,
        "fair_variety": 1,
    }
    weight_features = {"evidence": 0.6**3 / 2**0.5, "top_weight": 0.6}
    assert learned == pytest.approx(
        {**tier_features, **weight_features, "log_words": math.log(2)}
    )
    assert second_person == {"second_person_rate": 1}
    assert empty == [{}, {}]


def test_lexicon_learns_words_and_stems(model):
    assert {"blarf", "zorgling", "zorg*"} <= {
        term for term, weight in model.lexicon.weights.items() if weight > 0.75
    }


def create_sample_df(spark, rows):
    return create_df(
        spark, rows, text=pa.string(), label=pa.bool_(), fold=pa.int64()
    ).select("text", "label", "fold")


def test_term_weights_match_reference_implementation(spark):
    def compute_reference_weights(rows):
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_toxic, _ in rows:
            words = set(text.split())
            stems = Counter(
                f"{word[:size]}*"
                for word in words
                for size in (4, 5, 6, 7)
                if len(word) > size
            )
            counts_by_label[is_toxic].update(
                [
                    *words,
                    *(
                        stem
                        for stem, count in stems.items()
                        for _ in range(min(count, 3))
                    ),
                ]
            )
        counts = {
            term: (n_toxic, n_toxic + counts_by_label[False][term])
            for term, n_toxic in counts_by_label[True].items()
        }
        lower_bounds = {
            term: (t + 2 - 2 * math.sqrt(t * (n - t) / n + 1)) / (n + 4)
            for term, (t, n) in counts.items()
        }
        return {
            term: lower_bounds[term]
            for term, (t, n) in counts.items()
            if t >= 0.7 * n and lower_bounds[term] >= 0.3
        }

    rows = [
        (text, doc_id % 5 == 0, doc_id % 3)
        for doc_id, text in generate_synthetic_corpus(seed=5, n_texts=60)
    ]
    for held_out_fold, weights in enumerate(
        learn_term_weights(create_sample_df(spark, rows), n_folds=3)
    ):
        assert weights and weights == pytest.approx(
            compute_reference_weights([row for row in rows if row[2] != held_out_fold])
        )


def test_learned_vocabulary_is_not_truncated(spark):
    text = " ".join(
        map(
            "".join,
            islice(product("abcdefghijklmnopq", "rstuvwxyzäöüéèêàâ", repeat=2), 60_000),
        )
    )
    weights = learn_term_weights(
        create_sample_df(spark, [(text, True, 0), (f"{text} ", True, 1)]), n_folds=2
    )[-1]
    assert len(weights) == 60_000


def test_single_toxic_example_does_not_leak_into_its_own_score(spark):
    docs_df = documents(
        spark,
        [(0, "IDIOT!"), *((doc_id, f"kind words {doc_id}") for doc_id in range(1, 12))],
    )
    fitted_model = fit_toxicity_model(
        docs_df,
        create_labels_df(spark, [(doc_id, int(doc_id == 0)) for doc_id in range(12)]),
        n_trees=2,
    )
    assert (
        max(score for _, score in collect_tuples(fitted_model.score(docs_df)))
        < THRESHOLD
    )


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    rows = generate_synthetic_corpus(seed=1, n_texts=200)
    clean = [(doc_id, text) for doc_id, text in rows if doc_id % 5]
    edge_cases = [clean[0], (None, clean[1][1]), (300, None), (301, "")]
    toxic_suffix_row = (
        302,
        " ".join(
            [generate_text(random.Random(2), 20_000), *SYNTHETIC_TOXIC_WORDS * 250]
        ),
    )
    docs_df = documents(spark, [*rows, *edge_cases, toxic_suffix_row])
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        clean + edge_cases
    )


def test_edge_case_documents_score_below_threshold(spark, model):
    scores = collect_tuples(model.score(documents(spark, make_edge_case_documents())))
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in make_edge_case_documents()
    ]
    assert all(0 <= score < THRESHOLD for _, score in scores)
    assert model.score(documents(spark, [])).collect() == []


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 20) + " idiot" * (doc_id % 2))
        for doc_id in range(3_000)
    ]
    labels = [
        (doc_id, int(rng.random() < (0.6 if doc_id % 2 else 0.1)))
        for doc_id in range(2_400)
    ]
    fitted_model = fit_toxicity_model(
        documents(spark, rows), create_labels_df(spark, labels), n_trees=3
    )
    scores_df = fitted_model.score(documents(spark, rows[2_400:]))
    mean_scores = dict(scores_df.groupBy(scores_df.doc_id % 2).avg("score").collect())
    assert mean_scores == pytest.approx({0: 0.1, 1: 0.6}, abs=0.08)


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert collect_tuples(
        fit_toxicity_model(docs_df, create_labels_df(spark, given)).score(docs_df)
    ) == [(1, score), (2, score)]
