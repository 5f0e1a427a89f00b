"""Pipeline that turns raw documents into packed training sequences.

It filters out toxic and low-quality documents, keeps one document per near-duplicate group, and packs the
rest. Each stage takes the Spark session, the previous stage's output, and the corpus directory, whose
labelled documents are used to train the two filters.

Stages read only ``doc_id`` and ``text``. The first three pass all columns through unchanged, regardless of
column names or nulls. Text is never truncated, null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from caregraph.llm.queries import (
    fit_corpus_quality_filter,
    fit_corpus_toxicity_model,
    pack_documents,
    read_table,
)
from caregraph.llm.simhash import drop_near_duplicates
from caregraph.workspace import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.7. Every row, including duplicates, is scored on its text alone."""
    return fit_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_poor_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that pass the base thresholds and all learned rules. Drops empty documents but not duplicates."""
    return fit_corpus_quality_filter(spark, sf_dir).apply(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each SimHash group, breaking ties deterministically by text."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their sequence positions. Empty text becomes one end-of-document token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("quality_rules", without_poor_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to shared storage as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
