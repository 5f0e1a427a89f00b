"""Test the corpus jobs on the sample tables against reference implementations or held-out rows."""

import hashlib
import math
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caregraph.llm import queries
from caregraph.sqltext import read_sql
from tests.comparison import assert_matches_sql
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import to_little_endian_bytes


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def test_packed_pieces(spark, sample_dir, texts, word_level_file, library_ids):
    encoded = [
        (doc_id, [*library_ids(word_level_file, text), 1]) for doc_id, text in texts
    ]
    pieces = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        [
            (
                doc_id,
                start // 4096,
                start,
                len(ids),
                zlib.crc32(to_little_endian_bytes(ids)),
            )
            for doc_id, start, ids in pieces
        ]
    )
    assert packed_df.select("sequence_id").distinct().count() == math.ceil(
        sum(len(ids) for _, ids in encoded) / 4096
    )


def test_bpe_round_trips(spark, sample_dir, texts, tiktoken_ids):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    encoded = [(doc_id, text, tiktoken_ids(text)) for doc_id, text in texts]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(to_little_endian_bytes(ids)),
            sha256_hex(text.encode()),
        )
        for doc_id, text, ids in encoded
    ]
    assert to_multiset(queries.bpe_round_trips(spark, sample_dir)) == to_multiset(
        expected
    )


def test_simhash_groups(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force.find_near_duplicates(texts)
    ]
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_nearest_vectors(spark, large_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, large_dir).toArrow(),
        read_sql("nearest_vectors"),
        large_dir,
    )


def test_stored_token_ids(spark, sample_dir, texts, byte_level_file, library_ids):
    encoded = [
        (doc_id, [*library_ids(byte_level_file, text), 0]) for doc_id, text in texts
    ]
    end_offsets = accumulate(len(ids) for _, ids in encoded)
    expected = [
        (doc_id, end - len(ids), len(ids), zlib.crc32(to_little_endian_bytes(ids)))
        for (doc_id, ids), end in zip(encoded, end_offsets, strict=True)
    ]
    assert to_multiset(queries.stored_token_ids(spark, sample_dir)) == to_multiset(
        expected
    )


def test_document_token_counts(spark, sample_dir, texts, byte_level_file, library_ids):
    counts = [
        (doc_id, len(text.encode()), len(library_ids(byte_level_file, text)))
        for doc_id, text in texts
    ]
    assert to_multiset(queries.document_token_counts(spark, sample_dir)) == to_multiset(
        [(*row, row[2] > 512) for row in counts]
    )


def test_quality_verdicts(spark, sample_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(verdicts_df.drop("kept", "rule")) == to_multiset(
        [(doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in texts]
    )
    assert verdicts_df.filter("kept <> (NOT base_failed AND rule IS NULL)").isEmpty()


def test_quality_rules_generalize_to_another_corpus(spark, sample_dir, large_dir):
    verdicts_df = queries.fit_corpus_quality_filter(spark, sample_dir).judge(
        queries.read_table(spark, large_dir, "documents")
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).filter("NOT base_failed")
    assert (
        labelled_df.select(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )


def test_document_languages(spark, sample_dir, texts):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)


def test_url_verdicts(spark, large_dir):
    verdicts_df = queries.url_verdicts(spark, large_dir).drop("alias_rule")
    direct_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_matches_sql(
        direct_verdicts_df.toArrow(), read_sql("own_url_rules"), large_dir
    )


def test_toxicity_scores(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    n_true_positives = sum(row.toxic and row.predicted for row in rows)
    assert n_true_positives > 0.95 * sum(row.predicted for row in rows)
    assert n_true_positives > 0.85 * sum(row.toxic for row in rows)


def test_embedding_clusters(spark, sample_dir):
    embedding_rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    quantized_rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embedding_rows
    ]
    assert to_multiset(queries.embedding_clusters(spark, sample_dir)) == to_multiset(
        brute_force.k_means(quantized_rows, 40, 5, seed=2)
    )


def test_benchmark_like_documents(spark, sample_dir, texts):
    target_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = brute_force.importance_sample(
        texts, target_texts, percent=10, min_words=20, seed=2024
    )
    assert to_multiset(
        queries.benchmark_like_documents(spark, sample_dir)
    ) == to_multiset(expected)


def test_embedding_groups(spark, large_dir):
    assert_matches_sql(
        queries.embedding_groups(spark, large_dir).toArrow(),
        read_sql("embedding_groups"),
        large_dir,
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "other_value"),
    [
        (queries.document_languages, "documents", "lang", "'xx'"),
        (queries.toxicity_scores, "labels", "toxic", "1 - toxic"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, table, column, other_value
):
    baseline = job(spark, sample_dir).toArrow()
    is_held_out = F.col("doc_id").isin(
        baseline.filter(baseline["held_out"])["doc_id"].to_pylist()
    )
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_dir, name)
        if name == table:
            df = df.withColumn(
                column,
                F.when(is_held_out, F.expr(other_value)).otherwise(F.col(column)),
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).toArrow().sort_by("doc_id") == baseline.sort_by(
        "doc_id"
    )
