"""Skew-tolerant joins, for join keys where a single value may account for a large share of the rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_JOIN_SALTS = 256
MAX_PUSHDOWN_VALUES = 200

# A Bloom filter stored as a table of 64-bit words. A key's hash selects one word and three bits within it.
BLOOM_FILTER_WORDS = 2**18
_BLOOM_WORD_INDEX = f"pmod(_hash, {BLOOM_FILTER_WORDS})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with one or a few rows per key.

    Spark broadcasts a small lookup table. Otherwise adaptive query execution (AQE) splits a skewed partition
    across tasks, but only if the join does not share its shuffles with an adjacent aggregation or join.
    Adding a hash of the key to the join keys gives the join its own shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the keys {keys} need the same types on both sides, or equal values would hash differently"
        )
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def semi_join(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in the single-column ``keys_df``."""
    return lookup_join(df, keys_df.toDF(column), column, "left_semi")


def bloom_semi_join(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Run :func:`semi_join` against stored keys that are highly selective but may be too large to broadcast.

    Spark builds a runtime Bloom filter of the keys and drops most non-matching rows before the shuffle. It only
    does so if the key side is filtered by a comparison, so an always-true predicate is added.
    """
    return semi_join(df, column, keys_df.filter(F.hash(keys_df.columns[0]) >= -(2**31)))


def push_down_key_filter(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Before a join, push ``keys_df`` down to the scan of ``df`` if it has at most ``MAX_PUSHDOWN_VALUES`` values.

    Parquet can then skip data using its statistics, dictionaries and Bloom filters, which a join alone does not allow.
    """
    values = [
        value for (value,) in keys_df.dropna().distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df
        if len(values) > MAX_PUSHDOWN_VALUES
        else df.filter(F.col(column).isin(values))
    )


def anti_join(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join` drops."""
    return lookup_join(df, keys_df.toDF(column), column, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, key_sets: Sequence[tuple[Column, DataFrame]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches against ``key_sets``, without shuffling it.

    Each entry pairs a key expression on ``df`` with a single-column DataFrame of the same type. Only a Bloom filter
    of each is broadcast, with at most ``BLOOM_FILTER_WORDS`` rows; false positives grow beyond a few million keys.
    Remove them with an inner or outer join, since Spark would push a semi or anti join below the filter.
    """
    flagged = df.withColumn("_in_doubt", F.lit(False))
    for key, keys_df in key_sets:
        hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_hash"))
        bloom_filter = hashes.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS _word")).agg(
            F.expr(f"bit_or({_BLOOM_BIT_MASK}) AS _bits")
        )
        flagged = flagged.withColumn("_hash", F.xxhash64(key))
        flagged = flagged.join(
            F.broadcast(bloom_filter), F.expr(f"_word = {_BLOOM_WORD_INDEX}"), "left"
        )
        might_match = F.expr(
            f"_in_doubt OR (({_BLOOM_BIT_MASK}) & ~coalesce(_bits, 0)) = 0"
        )
        flagged = flagged.withColumn("_in_doubt", might_match).drop(
            "_hash", "_word", "_bits"
        )
    return flagged.filter("NOT _in_doubt").drop("_in_doubt"), flagged.filter(
        "_in_doubt"
    ).drop("_in_doubt")


def prefiltered_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys_df``, using a Bloom filter to drop most non-matches before the shuffle."""
    key = F.struct(*keys_df.columns)
    _, candidates = split_by_bloom_filter(df, [(key, keys_df.select(key.alias("key")))])
    return lookup_join(candidates, keys_df.distinct(), keys_df.columns).select(
        *df.columns
    )


def fan_out(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be hot on both sides.

    Such a key's inputs can be too small to be detected as skewed even though its output is huge. So ``left``
    is salted, and each row of ``right`` is replicated to only the salts that occur with its key.
    """
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), F.lit(NUM_JOIN_SALTS))
    )
    replicated = lookup_join(right, salted.select(*keys, "_salt").distinct(), keys)
    return (
        repartition_for_expansion(salted, *keys, "_salt")
        .join(replicated, [*keys, "_salt"])
        .drop("_salt")
    )


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a row-expanding step. An explicit partition count stops AQE from coalescing by input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, including null, in each Arrow batch. Requires no shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
