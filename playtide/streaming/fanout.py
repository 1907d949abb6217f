"""Fan out the CDC topic to the analytics table, the serving store and an external receiver."""

import logging
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtide.operators.changes import decode_messages, rejected_messages, valid_inserts
from playtide.operators.enrich import enrich
from playtide.runtime import postponing_chores, run_concurrently
from playtide.sinks.key_value import KeyValueStore
from playtide.sinks.receivers import Receiver
from playtide.storage.analytics import EventSink, as_streamed
from playtide.storage.ledger import Claim, SeenLedger
from playtide.storage.outbox import Outbox
from playtide.storage.table import Batch, Table
from playtide.storage.views import ServingViews
from playtide.storage.warehouse import Warehouse
from playtide.streaming.clock import TopicClock
from playtide.streaming.ingest import Reader
from playtide.streaming.monitor import ServingMonitor
from playtide.streaming.runner import StreamJob

log = logging.getLogger(__name__)


@dataclass
class FanOut(StreamJob):
    """Delivers streamed inserts to three sinks.

    The analytics table gets every valid insert. Only records accepted by the deduplication ledger are
    counted, published and posted. A table or store error fails the job, and a restart resumes with
    the sinks that are still missing the batch. Delivery to the receiver goes through an outbox,
    which isolates the stream from the receiver's errors and latency.
    """

    catalog: Reader
    analytics: EventSink
    quarantine: Table
    ledger: SeenLedger
    views: ServingViews
    store: KeyValueStore
    outbox: Outbox
    clock: TopicClock
    monitor: ServingMonitor | None = None

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        catalog: Reader,
        store: KeyValueStore,
        receiver: Receiver,
        monitor: ServingMonitor | None = None,
        analytics: EventSink | None = None,
        retrying: bool = False,
    ) -> Self:
        """Create the job from the tables in `warehouse`, optionally overriding the `analytics` sink."""
        tables = (
            analytics or warehouse.analytics,
            warehouse.quarantine,
            warehouse.ledger,
            warehouse.views,
        )
        clock = TopicClock(warehouse.folder / "topic_clock")
        return cls(
            catalog,
            *tables,
            store,
            warehouse.outbox(receiver, retrying),
            clock,
            monitor,
        )

    def start(self, *args, **kwargs) -> StreamingQuery:
        self.outbox.wake()
        return super().start(*args, **kwargs)

    def finish(self) -> None:
        self.outbox.wait()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        spark = rows.sparkSession
        inserts = as_streamed(valid_inserts(rows))
        catalog = self.catalog()
        with postponing_chores() as compaction_tasks:
            (claim, served_at), watermark, *_ = run_concurrently(
                spark,
                lambda: self._serve(inserts, catalog, batch),
                lambda: self.clock.advance(rows),
                lambda: self.analytics.append(enrich(inserts, catalog), batch),
                lambda: self.quarantine.append(rejected_messages(rows), batch),
            )
        # Enqueue events for the receiver only after they are written to the table and the store.
        post_write_tasks = [*compaction_tasks, lambda: self._release_expired(watermark)]
        if claim:
            post_write_tasks.append(lambda: self.outbox.put(claim.events, batch))
        if self.monitor:
            post_write_tasks.append(lambda: self.monitor.record(rows, batch, served_at))
        run_concurrently(spark, *post_write_tasks)
        start_time = time.monotonic()
        self.outbox.wake()
        log.info(
            "Batch %d waited %.3f s for the receiver.",
            batch.number,
            time.monotonic() - start_time,
        )

    def _serve(
        self, inserts: DataFrame, catalog: DataFrame, batch: Batch
    ) -> tuple[Claim | None, datetime]:
        if claim := self.ledger.claim_copies(inserts, batch, catalog):
            self.views.apply(claim.events, batch, self.store)
        return claim, datetime.now(UTC)

    def _release_expired(self, watermark: datetime) -> None:
        self.ledger.release_expired(watermark)
        self.views.release_expired(watermark)
