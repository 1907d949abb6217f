"""Streaming sources for the CDC topic, backed by Kafka or an append-only folder of Parquet files.

Both return the columns of `schemas.MESSAGES_SCHEMA` plus `enqueued_at`, the wall-clock time at which a
message became readable. For Kafka this equals `arrived_at`; for a replayed archive it is much later.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.folders import Folder, OwnedFolder
from playtide.functions.clock import epoch_micros, timestamp_literal
from playtide.schemas import MESSAGES_SCHEMA

EARLIEST, LATEST = "earliest", "latest"
STARTING_POSITIONS = (EARLIEST, LATEST)


class Topic(Protocol):
    def stream(
        self, checkpoint: Folder, starting_position: str = EARLIEST
    ) -> DataFrame:
        """Return the messages as a stream. `starting_position` applies only if `checkpoint` is empty."""

    def count_after(self, enqueued_at: datetime) -> int:
        """Count the messages enqueued after the given time."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, checkpoint: Folder, starting_position: str = EARLIEST
    ) -> DataFrame:
        options = self.reader_options(
            startingOffsets=_validate_starting_position(starting_position)
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def count_after(self, enqueued_at: datetime) -> int:
        options = self.reader_options(
            startingTimestamp=str(epoch_micros(enqueued_at) // 1000 + 1),
            startingOffsetsByTimestampStrategy=LATEST,
        )
        return self.spark.read.format("kafka").options(**options).load().count()

    def reader_options(self, **offset_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
            **offset_options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("enqueued_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of Parquet files. Set `schema` for other record types."""

    folder: Folder
    schema: str = MESSAGES_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, df: DataFrame) -> None:
        """Append rows atomically, so a running stream never sees a partial write."""
        with self.staging_folder() as staging:
            df.write.parquet((staging / "rows").path)
            self.release(staging / "rows")

    def staging_folder(self) -> OwnedFolder:
        """Return a new staging folder inside the topic that readers ignore."""
        return self.folder.new_child("_staged")

    def release(self, staged: Folder) -> None:
        staged.move_to(self.folder.new_child("published"))

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self._load(self.folder.spark.read)

    def stream(
        self, checkpoint: Folder, starting_position: str = EARLIEST
    ) -> DataFrame:
        if not (checkpoint / "started_from").exists():
            if _validate_starting_position(starting_position) == LATEST:
                self._skip_present_files(checkpoint)
            checkpoint.create_text("started_from", starting_position)
        return self._load(self.folder.spark.readStream.options(**self.options))

    def count_after(self, enqueued_at: datetime) -> int:
        return (
            self.read()
            .filter(F.col("enqueued_at") > timestamp_literal(enqueued_at))
            .count()
        )

    def _skip_present_files(self, checkpoint: Folder) -> None:
        """Mark existing files as processed in the checkpoint without reading them."""
        noop_writer = self._load(self.folder.spark.readStream).writeStream.foreachBatch(
            lambda df, batch_id: None
        )
        noop_writer.option("checkpointLocation", checkpoint.path).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _load(self, reader) -> DataFrame:
        if not self.folder.exists():
            self.folder.create()
        df = (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )
        return df.withColumn("enqueued_at", F.col("_metadata.file_modification_time"))


def _validate_starting_position(starting_position: str) -> str:
    if starting_position not in STARTING_POSITIONS:
        raise ValueError(
            f"A stream starts from one of {STARTING_POSITIONS}, not {starting_position!r}."
        )
    return starting_position
