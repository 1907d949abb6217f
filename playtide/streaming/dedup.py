"""Streaming event deduplication, either permanent or with a 24-hour TTL from each acceptance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.operators.changes import decode_messages, valid_inserts
from playtide.operators.dedup import earliest_copy
from playtide.schemas import ARRIVAL_SCHEMA, EVENT_VALUE_COLUMNS
from playtide.settings import SEEN_TTL
from playtide.storage.ledger import SeenLedger
from playtide.storage.table import Batch, Table
from playtide.streaming.clock import TopicClock
from playtide.streaming.runner import ViewJob


def deduplicate_inserts(
    messages: DataFrame, values: tuple[str, ...] = EVENT_VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate inserts by event ID, emitting each event in the batch where it first appears.

    `dropDuplicates` would keep an arbitrary record and shuffle all duplicates of an ID to one task, and a
    watermark would drop late events. This uses a stateful aggregation instead: an ID is new when it was
    first and last seen in the same batch. Only the value columns listed in `values` are kept.
    """
    inserts = valid_inserts(decode_messages(messages), values)
    timestamped = inserts.withColumn("batch_time", F.current_timestamp())
    state = timestamped.groupBy("event_id").agg(
        earliest_copy(timestamped, ahead_of_arrival=("batch_time",)).alias("first"),
        F.max("batch_time").alias("last_batch_time"),
    )
    is_new = F.col("first.batch_time") == F.col("last_batch_time")
    return state.filter(is_new).select(*(f"first.{name}" for name in inserts.columns))


class DeduplicatedEventsJob(ViewJob):
    """Base class for jobs that process each inserted event exactly once, with the columns in `values`."""

    values: tuple[str, ...] = EVENT_VALUE_COLUMNS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_inserts(stream, self.values)


class ExpiringDedup(ViewJob):
    """Accepts a record unless its event ID was accepted less than 24 hours before it arrived."""

    def __init__(self, folder: Folder):
        self.ledger = SeenLedger(folder / "seen", SEEN_TTL)
        self.clock = TopicClock(folder / "clock")
        self.accepted = Table(
            folder / "accepted", f"event_id bigint, content_id bigint, {ARRIVAL_SCHEMA}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_inserts(decode_messages(stream), values=("content_id",))

    def process(self, rows: DataFrame, batch: Batch) -> None:
        if claim := self.ledger.claim_copies(rows, batch):
            self.accepted.append(claim.events, batch)
        self.ledger.release_expired(self.clock.advance(rows))

    def result(self) -> DataFrame:
        """Return the accepted records, numbered per event ID. An ID is accepted at most once per 24 hours."""
        acceptance_number = F.row_number().over(
            Window.partitionBy("event_id").orderBy("arrived_at")
        )
        return self.accepted.read().select(
            "topic_partition",
            "topic_offset",
            "event_id",
            "content_id",
            F.col("arrived_at").alias("accepted_at"),
            acceptance_number.alias("acceptance"),
        )
