"""Versioned Parquet tables that jobs can replace or update without overwriting any file.

Every write goes to a new numbered subdirectory and is committed only once its ``_SUCCESS`` marker
exists. A job that fails midway therefore leaves the table unchanged, and a job can read the table
it is writing to. Concurrent writers are not supported.
"""

import operator
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caregraph.operators.joins import prefiltered_semi_join, deduplicate_within_batches
from caregraph.operators.merge import Upsert, merge_upserts
from caregraph.operators.reshape import union_all
from caregraph.sources import files
from caregraph.sources.buckets import (
    SUCCESS_MARKER_OPTION,
    SMALL_PAGE_OPTIONS,
    BucketedDataset,
    bucket_count,
    spark_bucket_id,
    repartition_by_bucket,
)
from caregraph.sources.schemas import to_ddl

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-(?P<kind>full|folded|changes)-(?P<tag>\w*)-\w+(?:-in(?P<n_buckets>\d+))?)/_SUCCESS"
)
_CHANGE_COLUMNS = {"_version": "int", "_removed": "boolean"}

# Small sets of lookup keys are also pushed down as a scan filter, unless scanning is faster than collecting them.
_SMALL_KEY_COUNT = 32
_SMALL_SCAN_BYTES = 2**20

# Spark's default codec does not compress hexadecimal IDs.
ID_CODEC = "zstd"

# Estimated stored bytes per row for each key column and each non-key column.
_KEY_BYTES, _VALUE_BYTES = 16, 2
# Incoming rows are counted in this many groups by key hash to detect skew: a hot key inflates its group.
_NUM_KEY_GROUPS = 256


@dataclass(frozen=True)
class _Version:
    path: str
    number: int
    kind: str
    tag: str
    n_buckets: int


def _list_committed_versions(spark: SparkSession, path: str) -> list[_Version]:
    matches = filter(
        None,
        map(_VERSION_FOLDER_PATTERN.fullmatch, files.glob(spark, f"{path}/*/_SUCCESS")),
    )
    return [
        _Version(
            match["path"],
            int(match["number"]),
            match["kind"],
            match["tag"],
            int(match["n_buckets"] or 1),
        )
        for match in matches
    ]


def get_latest_versions(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the path of each table matching ``pattern`` to its latest committed version number."""
    return {
        version.path.rpartition("/")[0]: version.number
        for version in _list_committed_versions(spark, pattern)
    }


def _list_active_versions(spark: SparkSession, path: str) -> list[_Version]:
    """Return the latest full snapshot and the deltas after it. A ``folded`` version supersedes all earlier deltas."""

    def slice_from_last(kind: str, versions: list[_Version]) -> list[_Version]:
        return versions[
            max(
                (
                    index
                    for index, version in enumerate(versions)
                    if version.kind == kind
                ),
                default=0,
            ) :
        ]

    since_snapshot = slice_from_last("full", _list_committed_versions(spark, path))
    return since_snapshot[:1] + slice_from_last("folded", since_snapshot[1:])


def _next_version_number(versions: Sequence[_Version]) -> int:
    return versions[-1].number + 1 if versions else 1


def _version_name(version_number: int, kind: str, tag: str = "") -> str:
    return f"{version_number:010d}-{kind}-{tag}"


def _version_folder(path: str, version_number: int, kind: str, tag: str = "") -> str:
    return f"{path}/{_version_name(version_number, kind, tag)}-{uuid.uuid4().hex[:8]}"


def encode_folder_name(text: Column | str) -> Column:
    """Encode ``text`` as a valid, unique directory name. Short values are URL-encoded and long ones are hashed."""
    encoded = F.url_encode(text)
    return F.when(
        F.length(encoded) > 100, F.concat(F.lit("~"), F.sha2(text, 256))
    ).otherwise(encoded)


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given column names and types that the optimizer knows to be empty."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
    )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new full snapshot of the table at ``path`` and return the stored data."""
    spark = df.sparkSession
    version_dir = _version_folder(
        path, _next_version_number(_list_active_versions(spark, path)), "full"
    )
    df.write.option(SUCCESS_MARKER_OPTION, True).partitionBy(*partition_by).parquet(
        version_dir
    )
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Like :func:`publish`, for any file format: yield a version directory and commit it if the block succeeds."""
    version_dir = _version_folder(
        path, _next_version_number(_list_active_versions(spark, path)), "full"
    )
    yield version_dir
    files.touch(spark, f"{version_dir}/_SUCCESS")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a committed version exists at ``path``."""
    return bool(_list_committed_versions(spark, path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that :func:`publish` wrote to ``path``."""
    return spark.read.parquet(published_folder(spark, path))


def published_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest snapshot published at ``path``."""
    versions = _list_active_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no finished table at {path}")
    if len(versions) > 1:
        raise ValueError(f"{path} has been updated by key; read it as a KeyedTable")
    return versions[0].path


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the version directories that new readers no longer need, so a retention job can expire them."""
    committed = _list_committed_versions(spark, path)
    active = _list_active_versions(spark, path)
    return [version.path for version in committed if version not in active]


def collect_key_group_stats(keys_df: DataFrame) -> list[Row]:
    """Collect ``n_rows`` and an approximate ``n_keys`` for each ``table`` and ``key_hash`` group of incoming rows."""
    aggregates = (
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("key_hash", 0.2).alias("n_keys"),
    )
    return (
        keys_df.groupBy("table", F.pmod("key_hash", F.lit(_NUM_KEY_GROUPS)))
        .agg(*aggregates)
        .collect()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus deltas of changed rows.

    ``columns`` maps names to types; key columns are never null. A version too large for one bucket is stored
    as a :class:`BucketedDataset` on the first key column, and a snapshot always has at least ``min_buckets``.
    With ``folder_by``, the table is partitioned by that column instead. Every ``compact_after`` deltas are
    compacted into one. The whole table is rewritten only once the deltas exceed a quarter of the snapshot's
    size, so the cost of an update does not grow with the table.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    folder_by: str | None = None
    compact_after: int = 50
    min_buckets: int = 1
    codec: str = "snappy"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return is_published(self.spark, self.path)

    def is_bucketed(self) -> bool:
        """Return whether any active version is bucketed, so that key lookups can prune buckets."""
        return any(
            version.n_buckets > 1
            for version in _list_active_versions(self.spark, self.path)
        )

    def n_buckets(self) -> int:
        """Return the number of buckets in the latest snapshot."""
        return max(
            (
                version.n_buckets
                for version in _list_active_versions(self.spark, self.path)[:1]
            ),
            default=1,
        )

    def has_updates(self) -> bool:
        """Return whether any deltas have been written since the latest snapshot."""
        return len(_list_active_versions(self.spark, self.path)) > 1

    def size(self) -> int:
        """Return the total size of the active versions in bytes."""
        return sum(
            files.size(self.spark, version.path)
            for version in _list_active_versions(self.spark, self.path)
        )

    def is_large(self) -> bool:
        """Return whether the table is large enough to justify an extra Spark job to scan or shuffle less of it."""
        return self.is_bucketed() or self.size() > _SMALL_SCAN_BYTES

    def buckets_for(self, n_rows: int) -> int:
        """Estimate the number of buckets needed for ``n_rows`` rows."""
        row_bytes = _KEY_BYTES * len(self.keys) + _VALUE_BYTES * (
            len(self.columns) - len(self.keys)
        )
        return 1 if self.folder_by else bucket_count(self.spark, n_rows * row_bytes)

    def buckets_to_merge_in(self, group_stats: Sequence[Row]) -> int:
        """Return the number of buckets to repartition into before merging, given :func:`collect_key_group_stats`.

        Return 1 if the keys are so heavily duplicated or skewed that rows must be merged before any shuffle.
        """
        sizes = [group.n_rows for group in group_stats] or [0]
        n_keys = sum(group.n_keys for group in group_stats)
        n_buckets = self.buckets_for(n_keys)
        return (
            n_buckets
            if (max(sizes) - min(sizes)) * n_buckets <= sum(sizes) <= 2 * n_keys
            else 1
        )

    def place(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Repartition ``df`` by bucket for a write with ``placed_in=n_buckets``."""
        return repartition_by_bucket(df, self.keys, n_buckets)

    def read(self) -> DataFrame:
        """Return the current rows, or no rows if the table does not exist. Only the deltas are shuffled."""
        versions = _list_active_versions(self.spark, self.path)
        if len(versions) < 2:
            return self._scan(versions).select(*self.columns)
        changes_df = self._scan(versions[1:])
        unchanged_df = self._scan(versions[:1]).join(
            changes_df, list(self.keys), "left_anti"
        )
        return self._latest(changes_df).unionByName(unchanged_df.select(*self.columns))

    def read_for_join(self) -> DataFrame:
        """Like :meth:`read`, for a join on the key. A bucketed, single-key table without deltas needs no shuffle."""
        versions = _list_active_versions(self.spark, self.path)
        return (
            union_all(self._scans(versions, None, for_join=True))
            if len(versions) == 1
            else self.read()
        )

    def read_one(self, value: Column) -> DataFrame:
        """Return the current rows whose first key column equals the literal ``value``.

        Reads one bucket per version and does not shuffle.
        """
        versions = _list_active_versions(self.spark, self.path)
        key_df = self._typed(
            self.spark.sql("VALUES (0)").select(value.alias(self.keys[0]))
        )
        bucket_ids = self._hashes(key_df, versions)
        key_filter = F.col(self.keys[0]) == value
        df = self._scan(versions, bucket_ids).filter(key_filter)
        if len(versions) > 1:
            changes_df = (
                self._scan(versions[1:], bucket_ids).filter(key_filter).alias("later")
            )
            key_condition = " AND ".join(
                f"own.{key} = later.{key}" for key in self.keys
            )
            is_superseded = F.expr(
                f"{key_condition} AND coalesce(own._version, 0) < later._version"
            )
            df = (
                df.alias("own")
                .join(changes_df, is_superseded, "left_anti")
                .filter("_removed IS NULL")
            )
        return df.select(*self.columns)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which has some or all of the key columns.

        Only the buckets of the requested keys are read. A single key column uses a bucketed join, and a composite
        key filters the rows first. Either way, non-matching rows of a bucketed table are not shuffled.
        """
        versions = _list_active_versions(self.spark, self.path)
        if not versions:
            return empty_dataframe(self.spark, self.columns)
        keys_df = self._typed(keys_df)
        bucket_ids = self._hashes(keys_df, versions)
        key_filter = self._key_filter(keys_df)
        if key_filter is not None:
            matched_df = self._matching(
                versions, keys_df.distinct(), bucket_ids
            ).filter(key_filter)
        elif versions[0].n_buckets == 1:
            matched_df = self._matching(versions, keys_df.distinct(), bucket_ids)
        elif len(self.keys) == 1:
            matched_df = self._matching(
                versions,
                self.place(keys_df.distinct(), versions[0].n_buckets),
                bucket_ids,
            )
        else:
            matched_df = prefiltered_semi_join(
                self._scan(versions, bucket_ids), keys_df
            )
        return (
            self._latest(matched_df)
            if len(versions) > 1
            else matched_df.select(*self.columns)
        )

    def missing_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct non-null keys in ``keys_df`` that are not in the table, pruning as :meth:`read_keys`."""
        versions = _list_active_versions(self.spark, self.path)
        keys = list(self.keys)
        non_null_df = self._typed(keys_df).dropna()
        keys_df = non_null_df.distinct()
        if not versions:
            return keys_df
        bucket_ids = self._hashes(non_null_df, versions)
        [snapshot_df] = self._scans(versions[:1], bucket_ids, for_join=True)
        if len(keys) == 1 and versions[0].n_buckets > 1:
            # Spark would push an anti join below the repartition, then shuffle the table if it has few buckets.
            stored_df = snapshot_df.select(*keys, F.lit(True).alias("_is_stored")).hint(
                "merge"
            )
            # Calling distinct() first would shuffle the keys twice. Map-side deduplication still avoids hot-key skew.
            joined_df = self.place(
                deduplicate_within_batches(non_null_df, *keys), versions[0].n_buckets
            ).join(stored_df, keys, "left")
            missing_df = joined_df.filter("_is_stored IS NULL").select(*keys).distinct()
        else:
            missing_df = keys_df.join(snapshot_df, keys, "left_anti")
        if len(versions) > 1:
            changes_df = self._last_changes(
                self._matching(versions[1:], keys_df, bucket_ids)
            )
            missing_df = missing_df.join(changes_df, keys, "left_anti").unionByName(
                changes_df.filter("_removed").select(*keys)
            )
        return missing_df

    def keys_written_after(self, version_number: int) -> DataFrame | None:
        """Return the keys upserted or deleted after ``version_number``, or ``None`` if the history has gaps."""
        newer = [
            version
            for version in _list_committed_versions(self.spark, self.path)
            if version.number > version_number
        ]
        if [version.number for version in newer] != list(
            range(version_number + 1, version_number + 1 + len(newer))
        ):
            return None
        change_versions = [
            version
            for version in newer
            if version.kind == "changes" or version.number == 1
        ]
        return self._scan(change_versions).select(*self.keys)

    def upsert(self, *upserts: Upsert, newer_by: Sequence[str] = ()) -> None:
        """Merge ``upserts`` into the table. See :func:`merge_upserts` for the merge semantics."""
        self.put(
            merge_upserts(
                upserts,
                self.columns,
                self.keys,
                self.read_keys if self.exists() else None,
                newer_by,
            )
        )

    def put(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        tag: str = "",
        placed_in: int = 1,
    ) -> None:
        """Atomically insert or replace the rows of ``df`` by key and delete the keys in ``remove``.

        Keys must be unique across ``df`` and ``remove``. ``tag``, a single word, is recorded for :meth:`last_tag`.
        If ``df`` is already repartitioned into ``placed_in`` > 1 buckets, the initial load is written in one pass
        without another shuffle.
        """
        versions = _list_active_versions(self.spark, self.path)
        version_number = _next_version_number(versions)
        df = df.selectExpr(*self.columns)
        if not versions:
            self._write(df, version_number, "full", tag, placed_in)
            return
        if remove is not None:
            df = df.unionByName(
                remove.select(*self.keys, F.lit(True).alias("_removed")),
                allowMissingColumns=True,
            )
        self._write(
            df.withColumn("_version", F.lit(version_number)),
            version_number,
            "changes",
            tag,
        )
        if len(versions) >= self.compact_after:
            self._fold()

    def replace(self, df: DataFrame, tag: str = "", placed_in: int = 1) -> None:
        """Replace the table's contents with ``df``. See :meth:`put` for ``tag`` and ``placed_in``."""
        versions = _list_active_versions(self.spark, self.path)
        # Skipping a version number signals to incremental consumers that they need a full refresh.
        self._write(
            df.selectExpr(*self.columns),
            _next_version_number(versions) + bool(versions),
            "full",
            tag,
            placed_in,
        )

    def last_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return _next_version_number(_list_active_versions(self.spark, self.path)) - 1

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit, which lets a restarted writer detect work it has already done."""
        versions = _list_active_versions(self.spark, self.path)
        return versions[-1].tag if versions else None

    def compact(self) -> None:
        """Merge the deltas into a new snapshot, with a bucket count that suits its current size."""
        versions = _list_active_versions(self.spark, self.path)
        if len(versions) > 1:
            self._write(
                self.read(), _next_version_number(versions), "full", versions[-1].tag
            )

    def _fold(self) -> None:
        snapshot, *deltas = versions = _list_active_versions(self.spark, self.path)
        if 4 * sum(files.size(self.spark, delta.path) for delta in deltas) > files.size(
            self.spark, snapshot.path
        ):
            self.compact()
        else:
            self._write(
                self._last_changes(self._scan(deltas)),
                _next_version_number(versions),
                "folded",
                versions[-1].tag,
            )

    def _typed(self, keys_df: DataFrame) -> DataFrame:
        """Cast keys to the table's types, since equal values of different types would hash to different buckets."""
        return keys_df.selectExpr(
            *(
                f"CAST({name} AS {self.columns[name]}) AS {name}"
                for name in keys_df.columns
            )
        )

    def _hashes(
        self, keys_df: DataFrame, versions: Sequence[_Version]
    ) -> list[int] | None:
        """Return the keys' bucket IDs in the version with the most buckets, or ``None`` if none can be pruned."""
        n_buckets = max((version.n_buckets for version in versions), default=1)
        if n_buckets == 1 or self.keys[0] not in keys_df.columns:
            return None
        bucket_ids = [
            bucket
            for (bucket,) in keys_df.select(spark_bucket_id(self.keys[0], n_buckets))
            .distinct()
            .collect()
        ]
        return bucket_ids if len(bucket_ids) < n_buckets else None

    def _key_filter(self, keys_df: DataFrame) -> Column | None:
        key = self.keys[0]
        if (
            key in keys_df.columns
            and self.columns[key] in ("string", "bigint")
            and self.is_large()
        ):
            values = keys_df.select(key).dropna().distinct().take(_SMALL_KEY_COUNT + 1)
            if len(values) <= _SMALL_KEY_COUNT:
                return reduce(
                    operator.or_,
                    (F.col(key) == value for (value,) in values),
                    F.lit(False),
                )
        return None

    def _matching(
        self,
        versions: Sequence[_Version],
        keys_df: DataFrame,
        bucket_ids: Collection[int] | None,
    ) -> DataFrame:
        scans = self._scans(versions, bucket_ids, for_join=True)
        return union_all(df.join(keys_df, keys_df.columns, "left_semi") for df in scans)

    def _last_changes(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in (*self.columns, *_CHANGE_COLUMNS) if name not in self.keys
        )
        latest_row = F.expr(
            f"max_by(struct({value_columns}), coalesce(_version, 0)) AS _row"
        )
        return (
            versioned_df.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "_row.*")
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return (
            self._last_changes(versioned_df)
            .filter("_removed IS NULL")
            .select(*self.columns)
        )

    def _scan(
        self, versions: Sequence[_Version], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        if not versions:
            return empty_dataframe(self.spark, {**self.columns, **_CHANGE_COLUMNS})
        return union_all(self._scans(versions, bucket_ids))

    def _scans(
        self,
        versions: Sequence[_Version],
        bucket_ids: Collection[int] | None,
        for_join: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield one scan per bucketed version and a single scan for all unbucketed versions."""
        schema = to_ddl({**self.columns, **_CHANGE_COLUMNS})
        for version in versions:
            if version.n_buckets > 1:
                yield BucketedDataset(
                    self.spark, version.path, self.keys, version.n_buckets
                ).read(schema, bucket_ids, for_join)
        if unbucketed_paths := [
            version.path for version in versions if version.n_buckets == 1
        ]:
            yield self.spark.read.schema(schema).parquet(
                *unbucketed_paths, recursiveFileLookup=True
            )

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        kind: str,
        tag: str,
        placed_in: int = 1,
    ) -> None:
        """Write ``df`` as a new version.

        Unless ``df`` is already repartitioned by bucket, its size is unknown until written. It is therefore staged
        first, then either committed as is or rewritten into buckets.
        """
        if placed_in > 1:
            version_dir = (
                f"{_version_folder(self.path, version_number, kind, tag)}-in{placed_in}"
            )
            BucketedDataset(self.spark, version_dir, self.keys, placed_in).write(
                df, self.codec
            )
            return

        staging = files.ManagedFolder(
            self.spark, self.path, _version_name(version_number, kind, tag)
        )
        partition_by = []
        if self.folder_by:
            # Not every value is a valid directory name, so partition by an encoded copy and keep the original column.
            partition_by = [f"by_{self.folder_by}"]
            df = df.withColumn(partition_by[0], encode_folder_name(self.folder_by))
        writer = df.sortWithinPartitions(*partition_by, self.keys[0]).write.option(
            SUCCESS_MARKER_OPTION, False
        )
        writer.options(**SMALL_PAGE_OPTIONS).partitionBy(*partition_by).parquet(
            staging.path, "append", compression=self.codec
        )

        min_buckets = self.min_buckets if kind == "full" else 1
        n_buckets = max(
            bucket_count(self.spark, files.size(self.spark, staging.path)), min_buckets
        )
        if n_buckets == 1 or self.folder_by:
            files.touch(self.spark, f"{staging.path}/_SUCCESS")
            return
        staged_df = self.spark.read.schema(df.schema).parquet(staging.path)
        self._write(
            self.place(staged_df, n_buckets).select(*df.columns),
            version_number,
            kind,
            tag,
            n_buckets,
        )
        staging.remove()
