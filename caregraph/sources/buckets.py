"""Parquet datasets hash-bucketed by key, so that a lookup reads only the buckets containing its keys.

The bucket count grows with the data in powers of two. This keeps the cost of a key lookup constant,
and lets the same list of hashes prune buckets in datasets of any size.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.sources import files

BUCKET_BYTES_SETTING = "spark.caregraph.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 2**16

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# In sorted files, small pages let Parquet skip most rows when filtering on the key.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}

_BUCKET_COLUMN = "key_bucket"
# Up to this many buckets are read directly by path, which avoids listing all partitions.
_SMALL_BUCKET_COUNT = 16


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of buckets needed to store ``n_bytes`` within the session's target bucket size."""
    min_buckets = math.ceil(
        n_bytes / int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    )
    return min(2 ** max(min_buckets - 1, 0).bit_length(), MAX_BUCKETS)


def spark_bucket_id(key: Column | str, n_buckets: int) -> Column:
    """Return the bucket id that Spark's native bucketing assigns to a key."""
    return F.pmod(F.hash(key), F.lit(n_buckets))


def repartition_by_bucket(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Repartition rows for writing to a :class:`BucketedDataset`, co-locating equal keys so they can be merged."""
    if len(keys) == 1:
        return rows.repartition(n_buckets, *keys)
    return rows.withColumn(
        _BUCKET_COLUMN, spark_bucket_id(keys[0], n_buckets)
    ).repartitionByRange(n_buckets, _BUCKET_COLUMN, *keys)


@dataclass(frozen=True)
class BucketedDataset:
    """A Parquet dataset that is unique on ``keys`` and hashed into ``count`` buckets by the first key.

    A single key uses Spark's native bucketing, so joins on the key do not need to shuffle the dataset.
    With a composite key, the first column may be heavily skewed, so each bucket is stored as a partition
    directory that multiple tasks can write and read.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    count: int

    def write(self, rows: DataFrame, codec: str) -> None:
        """Write to ``folder``, which must be new. Each task writes a file per bucket; see :func:`repartition_by_bucket`."""
        key = self.keys[0]
        options = {
            SUCCESS_MARKER_OPTION: True,
            "compression": codec,
            **SMALL_PAGE_OPTIONS,
        }
        if len(self.keys) == 1:
            writer = rows.write.bucketBy(self.count, key).sortBy(key)
            with self._table_name() as table_name:
                writer.options(**options).saveAsTable(
                    table_name, "parquet", path=self.folder
                )
            return
        sorted_df = rows.withColumn(
            _BUCKET_COLUMN, spark_bucket_id(key, self.count)
        ).sortWithinPartitions(_BUCKET_COLUMN, key)
        sorted_df.write.options(**options).partitionBy(_BUCKET_COLUMN).parquet(
            self.folder
        )

    def read(
        self, schema: str, hashes: Collection[int] | None = None, for_join: bool = False
    ) -> DataFrame:
        """Read all buckets, or only those containing keys with the given ``hashes``.

        ``for_join`` exposes the bucketing to Spark, which requires briefly registering a table in the session catalog.
        """
        bucket_ids = (
            None
            if hashes is None
            else sorted({key_hash % self.count for key_hash in hashes})
        )
        if len(self.keys) > 1:
            return self._partitions(schema, bucket_ids)
        df = (
            self._as_bucketed_table(schema)
            if for_join
            else self.spark.read.schema(schema).parquet(self.folder)
        )
        file_bucket_id = F.regexp_extract(
            "_metadata.file_name", r"_(\d+)\.c\d+", 1
        ).cast("int")
        return (
            df
            if bucket_ids is None
            else df.withColumn(_BUCKET_COLUMN, file_bucket_id)
            .filter(_bucket_filter_sql(bucket_ids))
            .drop(_BUCKET_COLUMN)
        )

    def _partitions(self, schema: str, bucket_ids: Sequence[int] | None) -> DataFrame:
        paths = [self.folder]
        if bucket_ids is not None and len(bucket_ids) <= _SMALL_BUCKET_COUNT:
            partition_paths = (
                f"{self.folder}/{_BUCKET_COLUMN}={bucket_id}"
                for bucket_id in bucket_ids
            )
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        df = (
            self.spark.read.schema(f"{schema}, {_BUCKET_COLUMN} int")
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return (
            df if bucket_ids is None else df.filter(_bucket_filter_sql(bucket_ids))
        ).drop(_BUCKET_COLUMN)

    def _as_bucketed_table(self, schema: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({self.keys[0]}) SORTED BY ({self.keys[0]}) INTO {self.count} BUCKETS"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the data files.
        """
        table_name = f"spark_catalog.default.caregraph_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _bucket_filter_sql(bucket_ids: Sequence[int]) -> str:
    return (
        f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})"
        if bucket_ids
        else "false"
    )
