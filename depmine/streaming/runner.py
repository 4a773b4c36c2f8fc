"""Shared streaming job infrastructure: file sources, checkpointing, and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from depmine.session import setting
from depmine.sources.schemas import FEED_SCHEMA, LINE_SCHEMA
from depmine.sources.sensor_files import FILE_PATTERN, is_archive, add_split_metadata
from depmine.sources.workspace import materialise

# Late data must never be dropped, so state is unbounded and has to be stored off-heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Keyed tables are hash-partitioned into this many directories. If key cardinality allows, use more
# shards than there are keys in a batch.
DEFAULT_SHARDS = 16

# A query copies its session's config on start. This lock serialises temporary config overrides across jobs.
_QUERY_START_LOCK = Lock()


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a Parquet file or a directory of incoming Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(_as_glob(path))
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a directory of incoming monthly CSV files or from a Parquet archive of lines."""
    reader = _create_stream_reader(spark, files_per_batch)
    if is_archive(path):
        return reader.schema(LINE_SCHEMA).parquet(_as_glob(path))
    return add_split_metadata(
        reader.text(path, lineSep="\n", pathGlobFilter=FILE_PATTERN)
    )


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `delivery_id`. No watermark is set, so every id stays in state indefinitely."""
    return feed.dropDuplicates(["delivery_id"])


class StreamJob(ABC):
    """Base class for a resumable streaming query that stores its checkpoint and tables in one directory."""

    output_mode = "append"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. Tables skip labels already committed, so a replay only performs missing writes."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the cumulative results of all batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'), or with `availableNow` if none is given."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _QUERY_START_LOCK, setting(
            stream.sparkSession, STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the results."""
        self.start(stream).awaitTermination()
        return self.results()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if the batch is computed, and a replay may skip all writes.
        self.store(materialise(batch) if self.stateful else batch, f"batch-{batch_id}")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def _as_glob(path: str) -> str:
    """Return a glob that matches only this path. Spark can stream a single file only if it is given as a glob."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"
