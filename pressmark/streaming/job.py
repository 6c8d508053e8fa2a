"""Base class for streaming jobs, providing checkpointing, a quarantine table and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pressmark import scratch
from pressmark.catalog import ALL_TABLES
from pressmark.errors import IntegrityError
from pressmark.session import settings
from pressmark.sources.files import Folder
from pressmark.sources.running_table import RunningTable
from pressmark.sources.tables import Database
from pressmark.streaming.landing import LandingSource

# Late data is always accepted, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 5


class StreamJob(ABC):
    """Incrementally updates a :class:`RunningTable` with ``schema`` under ``output`` from the ``source`` table.

    Spark's checkpoint determines the rows of each micro-batch, and the table applies each batch id only once.
    A job can therefore resume from any point without losing or duplicating rows. Input rows that fail the
    SQL predicate ``usable``, which must never evaluate to null, are written to a quarantine table.
    A job without an ``output`` cannot be resumed, so it compacts its table when it finishes.
    ``keys`` and ``partition_by`` configure the table, where the stream's batch ids are offset by ``first_batch``.
    """

    source: str
    schema: str
    keys: tuple[str, ...]
    partition_by: str
    first_batch = 0
    usable: str | None = None
    output_mode = "append"

    def __init__(self, db: Database, output: str | None = None):
        self.spark = db.spark
        self.output = output or scratch.new_folder(db.spark, "stream")
        partition_by = self.partition_by if output else "0"
        self.table = RunningTable(
            db.spark,
            f"{self.output}/table",
            self.schema,
            self.merge,
            self.keys,
            partition_by,
        )
        self._runs_once = output is None
        self._landing = LandingSource(
            db, f"{self.output}/split", is_final=self._runs_once
        )

    def arrivals(self, landing: LandingSource) -> DataFrame:
        """Return the job's input stream."""
        return landing.stream(self.source)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Convert a prepared micro-batch to change rows that match ``schema``."""
        return batch_df

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows and changes into the current rows."""

    def result(self) -> DataFrame:
        """Return the stored table as of the last committed batch."""
        return self.table.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows in their original form."""
        return self.spark.read.schema(ALL_TABLES[self.source].ddl).parquet(
            f"{self.output}/quarantine"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.freed_afterwards():
            is_new = self.table.apply(
                self.first_batch + batch_id, self.changes(batch_df)
            )
        if not is_new:
            # Spark commits a batch's state only if the batch is consumed, even when it is a replay.
            batch_df.write.format("noop").mode("append").save()

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        has_batches = self.table.exists() and self.table.next_batch() > self.first_batch
        if has_batches and not Folder(self.spark, self.output).exists(
            "checkpoints/table"
        ):
            raise IntegrityError(
                f"{self.output} has a table but no checkpoint, so new batches would pass for old ones"
            )
        stream_df = self.arrivals(self._landing)
        prepared_df = self.prepare(stream_df.where(self.usable or "true"))
        writers = {
            "table": prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
                self.store_batch
            )
        }
        if self.usable:
            invalid_df = stream_df.where(f"NOT ({self.usable})")
            writers["quarantine"] = invalid_df.writeStream.format("parquet").option(
                "path", f"{self.output}/quarantine"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        missing_settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with settings(self.spark, missing_settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output}/checkpoints/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, await termination and return the result. If one query fails, the other is stopped."""
        active_queries = self.start(interval)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()
        if self._runs_once:
            self.table.compact()
        return self.result()
