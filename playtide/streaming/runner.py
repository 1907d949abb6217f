"""Base classes for streaming jobs: query startup, checkpoint recovery and batch ids for idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtide.folders import Folder
from playtide.runtime import (
    cached,
    runs_locally,
    session_defaults,
    session_settings,
    transient_stages,
)
from playtide.settings import LIVE_TRIGGER
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import EARLIEST, FolderTopic, Topic
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch

# Applied only to settings that the session has not set explicitly.
STREAM_DEFAULTS = {
    # Keep state in RocksDB with changelog checkpointing, so that it isn't limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}

# Spark disables adaptive query execution (AQE) for stateful plans. Their output is processed by ordinary
# batch queries, which need AQE to size shuffle partitions and split skewed joins.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Batches up to this size are coalesced to one partition, so that aggregations avoid a shuffle.
SINGLE_TASK_MAX_ROWS = 5_000


class StreamJob(ABC):
    """Base class that defines a streaming plan and a handler for its micro-batches.

    After a failure, Spark replays the last batch. `process` passes `batch` to every table it
    writes, so that tables which have already committed the batch skip it.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan from the source stream."""
        return stream

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of the plan's output. `rows` is cached and never empty."""

    def finish(self) -> None:
        """Wait for the job's background work to complete. Called after the query terminates."""

    def start(
        self,
        topic: Topic,
        progress: Folder,
        starting: str = EARLIEST,
        every: str | None = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Start a query that runs until stopped, or with `every=None` until the available rows are consumed.

        An existing checkpoint in `progress` overrides `starting`.
        """
        stream = topic.stream(progress, starting)
        # The query id is stored in the checkpoint, so it changes exactly when batch numbers reset.
        query_id: Future[str] = Future()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", progress.path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda rows, batch_id: self._handle(
                    rows, Batch(f"stream-{query_id.result()}", batch_id)
                )
            )
        )
        with session_defaults(
            stream.sparkSession, _stream_defaults(stream.sparkSession)
        ):
            query = writer.start()
        query_id.set_result(query.id)
        return query

    def run(
        self,
        topic: Topic,
        progress: Folder,
        starting: str = EARLIEST,
        every: str | None = LIVE_TRIGGER,
    ) -> None:
        """Start the query and block until it terminates."""
        try:
            self.start(topic, progress, starting, every).awaitTermination()
        finally:
            self.finish()

    def drain(self, topic: Topic, progress: Folder, starting: str = EARLIEST) -> None:
        """Consume all rows currently available in the topic, then stop."""
        self.run(topic, progress, starting, every=None)

    @contextmanager
    def running(
        self, topic: Topic, progress: Folder, starting: str = EARLIEST
    ) -> Iterator[StreamingQuery]:
        """Run the query in the background with no trigger delay. On exit, process the remaining rows and stop."""
        query = self.start(topic, progress, starting, every="0 seconds")
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()
            self.finish()

    def replay(
        self,
        archive: DataFrame,
        order_by: str,
        folder: Folder,
        num_batches: int | None = None,
    ) -> None:
        """Stream an archived table through the job by ascending `order_by`, in batches of roughly equal size."""
        with folder.new_child("topic") as topic_folder:
            topic = FolderTopic(topic_folder, archive.schema.toDDL())
            with self.running(topic, folder.new_child("progress")) as query:
                for _ in publish_slices(
                    archive,
                    order_by,
                    compute_split_points(archive, order_by, num_batches),
                    topic,
                ):
                    query.processAllAvailable()

    def _handle(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows), transient_stages():
            # The count executes the plan exactly once, which its state stores require even for a replayed batch.
            if row_count := rows.count():
                with session_settings(rows.sparkSession, BATCH_SETTINGS):
                    self.process(
                        rows.coalesce(1) if row_count <= SINGLE_TASK_MAX_ROWS else rows,
                        batch,
                    )


class ViewJob(StreamJob):
    """A job that maintains a materialized view, stored in tables under the folder passed to its constructor."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the view as of the last completed batch. Safe to read while the job is running."""

    def compact(self) -> None:
        """Compact the job's keyed tables, including their large parts. Safe to call while the job is running."""
        for table in vars(self).values():
            if isinstance(table, KeyedTable):
                table.compact()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(STREAM_DEFAULTS)
    if runs_locally(spark):
        # Each shuffle partition opens a state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
