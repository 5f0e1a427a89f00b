"""Tests for importance resampling, checked against a brute-force sum of per-feature gains (log-likelihood ratios)."""

import random

import numpy as np
import pytest

from caregraph.llm.importance import (
    GainBitPlanes,
    HashedNgramFeaturizer,
    fit_importance_model,
    resample,
)
from tests.helpers import to_multiset, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def run_importance_resampling(
    spark, rows, target, featurizer=HashedNgramFeaturizer(), percent=30, min_words=3
):
    docs_df = documents(spark, rows)
    model = fit_importance_model(
        docs_df, documents(spark, enumerate(target)), featurizer
    )
    return resample(model.weigh(docs_df), percent, min_words, seed=5).drop("n_words")


@pytest.mark.parametrize(
    "gains", [[0, 0, 0], [-1, -1], [-8, 8, 7, -7], list(range(-40_000, 40_000, 401))]
)
def test_bit_planes_compute_exact_sums(gains):
    rng, gains = np.random.default_rng(0), np.array(gains)
    doc_indices = np.repeat(np.arange(5), [3, 0, 70_000, 1, 0])
    buckets = (rng.zipf(1.5, len(doc_indices)) - 1) % len(gains)
    expected = [
        gains[buckets[doc_indices == doc_index]].sum() for doc_index in range(5)
    ]
    assert GainBitPlanes(gains).totals(doc_indices, buckets, 5).tolist() == expected


@pytest.mark.parametrize(
    "features",
    [HashedNgramFeaturizer(), HashedNgramFeaturizer(n_buckets=70, max_gram=3)],
)
def test_weights_and_sample_match_brute_force_on_edge_cases(spark, features):
    rng = random.Random(0)
    rows = [
        *make_edge_case_documents(),
        *((1_000 + n_words, generate_text(rng, n_words)) for n_words in range(600)),
    ]
    target = [
        None,
        "",
        "The LONG text, Ünïcödé 漢字",
        *(generate_text(rng, 50, ["ka", "lo"]) for _ in range(5)),
    ]
    expected = brute_force.importance_sample(
        rows, target, 30, 3, 5, features.n_buckets, features.max_gram
    )
    assert to_multiset(
        run_importance_resampling(spark, rows, target, features)
    ) == to_multiset(expected)


def test_documents_similar_to_target_are_sampled_first(spark):
    rng = random.Random(1)
    target_syllables = ["zu", "xa"]
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 60, target_syllables)
                if doc_id % 10 == 0
                else generate_text(rng, 60)
            ),
        )
        for doc_id in range(300)
    ]
    target = [generate_text(rng, 20_000, target_syllables)] * 20
    sampled = collect_tuples(
        run_importance_resampling(spark, rows, target, percent=5)
        .dropna()
        .select("doc_id")
    )
    assert len(sampled) == 15 and all(doc_id % 10 == 0 for (doc_id,) in sampled)


def test_rank_cutoff_is_exact_with_many_duplicate_rows(spark):
    rows = [(7, "one and the same")] * 9_000 + [
        (doc_id, "some other words") for doc_id in range(100, 140)
    ]
    ranks = [
        rank
        for (rank,) in collect_tuples(
            run_importance_resampling(spark, rows, ["same"]).select("rank")
        )
    ]
    assert len(ranks) == len(rows) and sorted(filter(None, ranks)) == list(
        range(1, 2_712 + 1)
    )


@pytest.mark.parametrize(
    ("rows", "target"),
    [([], ["some words"]), ([(1, "a b c"), (2, None)], []), ([], [])],
)
def test_handles_empty_source_or_target(spark, rows, target):
    result_df = run_importance_resampling(spark, rows, target)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert to_multiset(result_df) == to_multiset(
        brute_force.importance_sample(rows, target, 30, 3, 5)
    )
