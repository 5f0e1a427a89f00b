"""Stream deduplication that handles any number of duplicates, however late they arrive."""

from pyspark.sql import DataFrame

from caregraph.operators.joins import deduplicate_within_batches


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, tracking seen keys in Spark's state store.

    On a stream, ``dropDuplicates`` has no partial aggregation before its shuffle and would send all duplicates
    of a row to one task. A map-side deduplication runs first to limit that skew.
    """
    return deduplicate_within_batches(df, key).dropDuplicates([key])
