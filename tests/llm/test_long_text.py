"""Run every text operator on a synthetic 20 MB document to verify that none of them truncates it."""

import hashlib
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caregraph.llm.abuse_features import FEATURES, Lexicon
from caregraph.llm.byte_bpe import ByteBpe, read_ranks
from caregraph.llm.importance import fit_importance_model
from caregraph.llm.language import fit_language_model
from caregraph.llm.packing import split_documents, pack_pieces
from caregraph.llm.quality import QualityFilter
from caregraph.llm.simhash import find_near_duplicate_groups
from caregraph.llm.token_counts import count_tokens
from caregraph.llm.token_files import write_token_files
from caregraph.workspace import materialize
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import create_df

SENTENCE = " Several unremarkable sentences continue without any interruption"
ENDING = " you idiot"
N_SENTENCES = 20 * 2**20 // len(SENTENCE)
N_WORDS = 7 * N_SENTENCES + 2


@pytest.fixture(scope="module")
def docs(spark):
    text_expr = (
        f"concat(repeat('{SENTENCE}', int(id) + {N_SENTENCES}), '{ENDING}') AS text"
    )
    return materialize(
        spark.range(1).selectExpr("id AS doc_id", text_expr), "long-text"
    )


def n_tokens(encode) -> int:
    return N_SENTENCES * len(encode(SENTENCE)) + len(encode(ENDING))


def test_packing(docs, word_level_file, library_ids):
    pieces_df = pack_pieces(
        split_documents(docs, word_level_file, 4096, end_id=1).drop("ids"), 4096
    )
    assert collect_tuples(pieces_df.select(F.sum("length"))) == [
        (n_tokens(lambda text: library_ids(word_level_file, text)) + 1,)
    ]


def test_byte_level_bpe(docs, ranks_file):
    bpe = ByteBpe(read_ranks(ranks_file))
    digest = hashlib.sha256((SENTENCE * N_SENTENCES + ENDING).encode())
    assert collect_tuples(docs.select(F.sha2(bpe.decode(bpe.encode("text")), 256))) == [
        (digest.hexdigest(),)
    ]


def test_token_files_and_counts(docs, byte_level_file, library_ids, tmp_path):
    expected = n_tokens(lambda text: library_ids(byte_level_file, text))
    assert collect_tuples(count_tokens(docs, byte_level_file).select("n_tokens")) == [
        (expected,)
    ]
    stored_df = write_token_files(
        docs, f"{tmp_path}/tokens", byte_level_file, end_id=0
    ).documents()
    assert collect_tuples(stored_df.select(F.size("ids"))) == [(expected + 1,)]


def test_simhash(docs):
    [(fingerprint,)] = collect_tuples(
        find_near_duplicate_groups(docs).select("fingerprint")
    )
    assert fingerprint % 2**64 == brute_force.simhash(SENTENCE * 100 + ENDING)


def test_quality_and_importance(docs):
    assert collect_tuples(
        QualityFilter().judge(docs).select("n_words", "n_repeat_words")
    ) == [(N_WORDS, N_WORDS - 2)]
    assert collect_tuples(fit_importance_model(docs, docs).weigh(docs)) == [
        (0, N_WORDS, N_WORDS, 0)
    ]


def test_language_and_toxicity(spark, docs):
    examples = [(SENTENCE * 2, "start"), (SENTENCE * 2 + ENDING, "all")]
    model = fit_language_model(
        create_df(spark, examples, text=pa.string(), lang=pa.string())
    )
    [(prediction, values)] = docs.select(
        model.predict("text"), Lexicon({}).features("text")
    ).collect()
    features = dict(zip(FEATURES, values, strict=True))
    assert (prediction["language"], features["insult_variety"]) == ("all", 1)
    assert features["log_words"] == pytest.approx(math.log(N_WORDS))
