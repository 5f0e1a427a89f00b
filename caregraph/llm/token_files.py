"""Parquet storage for a tokenized corpus, supporting document, token-range and metadata-only reads.

``tokens`` has one row per document, sorted by ``doc_id`` within and across its files (shards). Token ids are
stored in a list column. Row groups and pages are kept small so that reads by id or position can prune them
using statistics and page indexes. ``shards`` records each shard's start offset in the global token stream.
It is written last, so its absence indicates an incomplete write.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.llm.batches import map_batches, broadcast_value, iter_slices, whole_text
from caregraph.llm.segments import TOKENIZING_SLICE_BYTES
from caregraph.llm.tokenizing import BatchTokenizer
from caregraph.llm.words import list_offsets

# Caps the size of the shards table, which readers broadcast.
MAX_SHARDS = 2**20

_TOKEN_SCHEMA = "doc_id long, shard int, position long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, n_documents long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class TokenEncoding:
    """Parquet settings for token ids. Dictionary encoding suits natural text; delta suits numerically close ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. The v2 writer falls back to delta encoding without a dictionary."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 16),
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` are pushed down to skip row groups and pages.
        """
        return self._with_start(self._tokens())

    def metadata(self) -> DataFrame:
        """Return :meth:`documents` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at offsets ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document."""
        overlapping_shards = self.shards().filter(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        bounds = overlapping_shards.select(
            F.min("shard"), F.max("shard"), F.min("shard_start"), F.max("shard_start")
        )
        first_shard, last_shard, first_shard_start, last_shard_start = (
            bound or 0 for bound in bounds.first()
        )
        leading_docs = self._tokens().filter(
            f"shard = {first_shard} AND position <= {start - first_shard_start}"
        )
        first_position = leading_docs.select(F.max("position")).first()[0] or 0
        docs_in_range = self._tokens().filter(
            f"shard BETWEEN {first_shard} AND {last_shard} AND (shard > {first_shard} OR position >= {first_position})"
            f" AND (shard < {last_shard} OR position < {stop - last_shard_start})"
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        return (
            self._with_start(docs_in_range)
            .filter(slice_start < slice_end)
            .select("doc_id", slice_start.alias("start"), ids.alias("ids"))
        )

    def shards(self) -> DataFrame:
        """Return ``shard``, ``n_documents``, ``shard_tokens`` and ``shard_start`` (the offset of its first token)."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.folder}/tokens")

    def _with_start(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(F.broadcast(self.shards()), "shard")
        return joined.selectExpr(
            "doc_id", "shard_start + position AS start", "n_tokens", "ids"
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenEncoding = TokenEncoding(),
    n_shards: int | None = None,
) -> TokenFiles:
    """Tokenize each document, append ``end_id``, and write the token ids to the new directory ``output_dir``.

    ``n_shards`` defaults to the session's number of shuffle partitions. A null or empty text is stored as
    just ``end_id``, and long texts are never truncated. Every row is written: null ids sort first, and rows
    that share an id are ordered by text hash. Other columns are ignored. Empty input produces empty
    tables.
    """
    spark = docs.sparkSession
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_shards > MAX_SHARDS:
        raise ValueError(f"a corpus can have at most {MAX_SHARDS} shards")
    tokenizer = broadcast_value(BatchTokenizer.from_file(tokenizer_file))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            keys = batch.select(["doc_id", "shard"])
            for texts in iter_slices(batch["text"], TOKENIZING_SLICE_BYTES):
                ids = tokenizer.value.encode(texts, end_id)
                offsets = position + list_offsets(ids)
                columns = [
                    *keys[: len(texts)].columns,
                    offsets[:-1],
                    offsets[1:] - offsets[:-1],
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "shard", "position", "n_tokens", "ids"]
                )
                keys, position = keys[len(texts) :], offsets[-1]

    # The text hash acts as a salt, so the rows of a skewed id can be spread over several shards.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            whole_text("text").alias("text"),
        )
    )
    encoded = map_batches(sorted_docs, encode_shard, _TOKEN_SCHEMA)
    encoded.write.options(**layout.writer_options()).parquet(f"{output_dir}/tokens")

    written_tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{output_dir}/tokens")
    shards = written_tokens.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{output_dir}/shards")
    return TokenFiles(spark, output_dir)
