"""Similarity self-join that finds all text pairs within a small edit distance without a cross join.

Two filters generate the candidate pairs, and neither produces false negatives:

* If a text is split into ``max_edits + 1`` segments, at least one segment is unchanged and appears in
  the other text at nearly the same position (Li et al., "Pass-Join", VLDB 2012).
* A hot segment, such as a common first name, would pair up all texts that share it. Those texts are
  matched by deletion neighborhood instead: similar texts share a variant obtained by deleting characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.workspace import materialize

TEXTS_PER_SEGMENT = 64


def find_similar_text_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    texts_per_segment: int = TEXTS_PER_SEGMENT,
) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` with equal ``keys`` and an edit ``distance`` of at most ``max_edits``.

    ``texts`` has distinct rows of ``keys`` and ``text``. ``texts_per_segment`` only selects which filter is used.
    """
    bucket_keys = [*keys, "signature"]
    texts = repartition_for_expansion(texts, *keys, "text")
    segments = _with_signatures(
        texts,
        max_edits,
        [(0, segment_index, 0) for segment_index in range(max_edits + 1)],
    )
    probes = _with_signatures(texts, max_edits, _segment_probes(max_edits))
    bucket_sizes = segments.groupBy(*bucket_keys).count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > texts_per_segment).select(*bucket_keys),
        "crowded-segments",
    )

    def join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
        return lookup_join(
            left, right.withColumnRenamed("text", "other"), bucket_keys
        ).select(*keys, "text", "other")

    hot_texts = lookup_join(probes, hot_buckets, bucket_keys, "left_semi").select(
        *keys, "text"
    )
    variants = _deletion_signatures(
        repartition_for_expansion(hot_texts, *keys, "text").distinct(), max_edits
    )
    candidates = join_on_signature(
        probes, lookup_join(segments, hot_buckets, bucket_keys, "left_anti")
    ).union(join_on_signature(variants, variants))
    return (
        candidates.filter("text <> other")
        .select(
            *keys,
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", max_edits).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _segment_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return where to probe for a matching text's segment: (how much shorter that text is, segment index, shift).

    Some unchanged segment always has no more edits than segments on either side of it, which bounds the shift.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _with_signatures(
    texts: DataFrame, max_edits: int, positions: Sequence[tuple[int, int, int]]
) -> DataFrame:
    structs_sql = ", ".join(f"struct{position}" for position in positions)
    length = "(length(text) - shorter)"
    begin, end = (
        f"({length} * {boundary} div {max_edits + 1})"
        for boundary in ("number", "(number + 1)")
    )
    segment = f"substr(text, {begin} + shift + 1, {end} - {begin})"
    exploded = texts.selectExpr(
        "*", f"inline(array({structs_sql})) AS (shorter, number, shift)"
    )
    return exploded.selectExpr(
        *texts.columns, f"xxhash64({length}, number, {segment}) AS signature"
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each variant with up to ``max_edits`` characters deleted. A position past the end deletes nothing."""
    variants = texts.selectExpr("*", "text AS remainder", "1 AS place")
    for _ in range(max_edits):
        variants = variants.withColumn(
            "place", F.explode(F.sequence("place", F.length("remainder") + 1))
        )
        variants = variants.withColumn(
            "remainder", F.overlay("remainder", F.lit(""), "place", 1)
        )
    return variants.select(
        *texts.columns, F.xxhash64("remainder").alias("signature")
    ).distinct()
