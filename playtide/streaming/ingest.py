"""Ingest the CDC topic into the analytics table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.changes import (
    INSERT,
    decode_messages,
    rejected_messages,
    valid_inserts,
)
from playtide.operators.dedup import deduplicate_events
from playtide.operators.enrich import enrich, enrich_as_of_arrival
from playtide.runtime import run_concurrently
from playtide.schemas import ARRIVAL_ORDER
from playtide.storage.analytics import EventSink, as_streamed
from playtide.storage.destinations import Destinations
from playtide.storage.ledger import SeenLedger
from playtide.storage.table import Batch, Table
from playtide.streaming.runner import StreamJob

# Consumed offset range and message counts per batch and topic partition.
CONSUMPTION_LOG_SCHEMA = (
    "topic_partition int, first_offset bigint, last_offset bigint, last_arrived_at timestamp, "
    "messages bigint, rows_written bigint"
)

# Called for every batch, so that a running job sees rows that were added since it started.
Reader = Callable[[], DataFrame]


@dataclass
class Ingest(StreamJob):
    """Enriches and appends every valid insert, including duplicates, and quarantines invalid messages.

    If `loads` is set, content missing from the catalog is looked up in records loaded before the event arrived.
    If `consumption` is set, that table (see `CONSUMPTION_LOG_SCHEMA`) accounts for every message read.
    """

    catalog: Reader
    analytics: EventSink
    quarantine: Table
    loads: Reader | None = None
    consumption: Table | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        inserts = valid_inserts(rows)
        catalog = self.catalog()
        enriched = (
            enrich_as_of_arrival(inserts, catalog, self.loads())
            if self.loads
            else enrich(inserts, catalog)
        )
        outputs = [
            (self.analytics, as_streamed(enriched)),
            (self.quarantine, rejected_messages(rows)),
        ]
        if self.consumption:
            outputs.append((self.consumption, _summarize_consumed_offsets(rows)))
        run_concurrently(
            rows.sparkSession,
            *(partial(table.append, output, batch) for table, output in outputs)
        )


@dataclass
class ClaimingIngest(StreamJob):
    """Stores and counts only the events it claims in a permanent deduplication ledger, which backfills may share."""

    catalog: Reader
    ledger: SeenLedger
    destinations: Destinations
    quarantine: Table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        inserts = as_streamed(valid_inserts(rows))

        def claim_and_deliver() -> None:
            claim = self.ledger.claim_copies(
                inserts.select("event_id", *ARRIVAL_ORDER), batch
            )
            self.destinations.deliver(
                claim and claim.filled_from(deduplicate_events(inserts)), self.catalog()
            )

        run_concurrently(
            rows.sparkSession,
            claim_and_deliver,
            lambda: self.quarantine.append(rejected_messages(rows), batch),
        )


def _summarize_consumed_offsets(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count("*").alias("messages"),
        F.count_if(F.col("reason").isNull() & (F.col("op") == INSERT)).alias(
            "rows_written"
        ),
    )
