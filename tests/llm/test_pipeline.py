"""Integration tests that run the corpus pipeline stages in order."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caregraph.workspace import materialize
from tests.helpers import to_multiset
from tests.llm.corpora import documents, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def write_corpus(corpus_dir, rows):
    """Write (doc_id, text, quality, toxic) rows as the pipeline's documents and labels input tables."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "quality": pa.int32(),
            "toxic": pa.int32(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table.select(["doc_id", "text"]), corpus_dir / "documents.parquet")
    pq.write_table(table.drop_columns("text"), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The insults and low-quality texts are synthetic test data.
    rng = random.Random(0)
    clean = [(doc_id, generate_text(rng, 120), 1, 0) for doc_id in range(120)]
    clean += [
        (120, generate_text(rng, 9_000), None, None),
        (None, generate_text(rng, 80), None, None),
    ]
    toxic = [
        (doc_id, f"{generate_text(rng, 120)} you stupid idiot", 1, 1)
        for doc_id in range(200, 240)
    ]
    low_quality = [
        (doc_id, generate_text(rng, 120).replace(" ", "### "), 0, 0)
        for doc_id in range(300, 340)
    ]
    low_quality += [
        (340, None, None, None),
        (341, "", 1, 0),
        (342, "again and " * 90, None, None),
    ]
    duplicates = [
        clean[0],
        (400, clean[1][1], None, None),
        (401, clean[2][1].replace(" ", "  "), None, None),
    ]

    remaining = clean + duplicates + low_quality + toxic
    corpus_dir = write_corpus(tmp_path, remaining)
    docs_df = documents(spark, [row[:2] for row in remaining])
    columns = docs_df.columns
    for (name, stage), removed in zip(
        corpus_pipeline.STAGES[:3], (toxic, low_quality, duplicates), strict=True
    ):
        docs_df, remaining = (
            materialize(stage(spark, docs_df, corpus_dir), name),
            remaining[: -len(removed)],
        )
        assert docs_df.columns == columns
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            [row[:2] for row in remaining]
        ), name

    pieces_df = corpus_pipeline.STAGES[3][1](spark, docs_df, corpus_dir)
    assert to_multiset(pieces_df.filter("piece = 0").select("doc_id")) == to_multiset(
        [row[:1] for row in clean]
    )
    assert {row.doc_id for row in pieces_df.filter("piece > 0").collect()} == {120}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces_df.collect() == []
