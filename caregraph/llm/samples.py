"""Deterministic, size-bounded sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.batches import whole_text
from caregraph.workspace import materialize


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *columns), 11) / 2.0**53


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return each distinct ``text`` with its boolean ``label``.

    ``labels`` has ``doc_id`` and ``label``. Null labels and labels without a matching document are dropped.
    Multiple labels for an id or a text are resolved by majority vote, with ties resolving to false, so a
    heavily duplicated text has the same weight as any other. Only the sampled texts are shuffled.
    """
    majority_label = (F.avg(F.col("label").cast("boolean").cast("int")) > 0.5).alias(
        "label"
    )
    doc_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(majority_label)
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )

    # Downsample first to keep the sort below small, regardless of the number of upstream tasks.
    downsampled = doc_labels.filter(
        hash_uniform("doc_id") * doc_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = downsampled.orderBy(hash_uniform("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy(whole_text("text").alias("text")).agg(majority_label)
