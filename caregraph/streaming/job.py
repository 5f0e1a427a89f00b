"""Shared infrastructure for streaming jobs: the file source, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caregraph.session import changed_settings
from caregraph.sources.schemas import DATASETS, to_ddl, parse_schema
from caregraph.sources.tables import KeyedTable

# A job may keep state for every row it has processed, so use RocksDB to keep that state off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, dataset: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, using the dataset's declared schema."""
    reader = spark.readStream.schema(to_ddl(DATASETS[dataset].columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming job that keeps its tables and checkpoint in ``folder`` and resumes from there.

    Spark replays the last micro-batch after a failure, so :meth:`store` must be idempotent.
    """

    # Names of the streaming input datasets, in argument order.
    inputs: ClassVar[tuple[str, ...]]

    # Names of the static lookup datasets, passed as additional constructor arguments.
    lookups: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from its tables."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` ("1 minute"). By default, process the backlog and stop.

        ``partitions`` overrides the session's number of shuffle partitions. The first run fixes it for the
        job's state, and each partition writes a file per micro-batch. State is kept in RocksDB unless the
        session configures another state store provider.
        """
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )

        # A query copies the session configuration at startup, so the overrides can be reverted afterwards.
        with changed_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def _table(self, name: str, key_schema: str, value_schema: str = "") -> KeyedTable:
        keys = parse_schema(key_schema)
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            keys | parse_schema(value_schema),
            list(keys),
        )
