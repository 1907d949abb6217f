"""The analytics table of enriched events and the schema for quarantined messages."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import timestamp_literal, utc_date, within
from playtide.operators.enrich import UNKNOWN_CONTENT
from playtide.schemas import ARRIVAL_SCHEMA, ENRICHED_SCHEMA, ENRICHED_COLUMNS
from playtide.storage.table import Batch, Table

STREAM, BACKFILL = "stream", "backfill"

# An enriched event plus lineage columns: the source of its content attributes, the job type that
# wrote it, and its message metadata. Backfilled rows have no message and use the run time as `arrived_at`.
STORED_EVENT_SCHEMA = (
    f"{ENRICHED_SCHEMA}, origin string, writer string, {ARRIVAL_SCHEMA}"
)

QUARANTINED_MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key binary, msg_value binary, reason string, field_name string"


class EventSink(Protocol):
    """A sink for enriched events: an `AnalyticsTable` or a SQL database table."""

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has already been appended."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows unless the batch is already committed. Return the number of rows added."""

    def event_ids(self) -> DataFrame:
        """Return the `event_id` of every row."""


def as_streamed(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("writer", F.lit(STREAM))


def as_backfilled(events: DataFrame, run_at: datetime) -> DataFrame:
    return events.withColumns(
        {
            "writer": F.lit(BACKFILL),
            "arrived_at": timestamp_literal(run_at),
            "topic_partition": F.lit(None).cast("int"),
            "topic_offset": F.lit(None).cast("bigint"),
        }
    )


class AnalyticsTable(Table):
    """Enriched events, sharded by the UTC date of `event_ts`.

    Events with unknown content go to the null shard, so they can be repaired without rewriting other shards.
    """

    UNMATCHED = None

    def __init__(self, folder: Folder):
        is_matched = F.col("origin") != UNKNOWN_CONTENT
        super().__init__(
            folder,
            STORED_EVENT_SCHEMA,
            shard_by=F.when(is_matched, utc_date("event_ts")),
        )

    def events(self) -> DataFrame:
        """Return all events with the eleven analyst-facing columns."""
        return self.read().select(*ENRICHED_COLUMNS)

    def event_ids(self) -> DataFrame:
        return self.read().select("event_id")

    def events_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return events in the UTC range [start, end), pruning date shards outside it."""
        start_date = start.date().isoformat()
        end_date = end.date().isoformat()
        parts = [
            part
            for part in self.parts()
            if part.shard == self.UNMATCHED or start_date <= part.shard <= end_date
        ]
        return (
            self.scan(parts)
            .filter(within("event_ts", start, end))
            .select(*ENRICHED_COLUMNS)
        )
