"""Base classes for streaming jobs: checkpointing, triggers and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellarbook.session import is_local, temporary_defaults
from cellarbook.sinks.keyed import KeyedTable
from cellarbook.sources.shop import Shop

# For jobs with per-order state. That state never expires, so it must stay off the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one folder.

    Spark retries interrupted micro-batches. To keep writes idempotent, results are committed by
    batch id, and ids that are already committed are skipped.
    """

    feeds: ClassVar[Mapping[str, str]]
    """Streaming source tables and their schemas, in the order that `start` expects them."""

    settings: ClassVar[Mapping[str, str]] = {}
    """Default Spark configuration for this job's query. Session settings take precedence."""

    def __init__(self, shop: Shop, folder: str) -> None:
        self.shop = shop
        self.spark = shop.spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure how each micro-batch is written."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at the `every` interval (e.g. '15 minutes'), or run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.transform(*streams).writeStream.trigger(**trigger)
        settings = dict(self.settings)
        if is_local(self.spark):
            # Streaming does not coalesce small partitions, and 200 state stores is excessive on one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with temporary_defaults(self.spark, settings):
            return (
                self.sink(writer)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A job whose `transform` is a stateful aggregation. Each micro-batch upserts its updated rows."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, shop: Shop, folder: str) -> None:
        super().__init__(shop, folder)
        self.table = KeyedTable(self.spark, f"{folder}/table", self.keys)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated by one micro-batch."""
        if self.table.has_batch(batch_id):
            # The state store only advances when the batch is evaluated, so run it and discard the output.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
