"""Outbox that stores unacknowledged stream events and delivers them to the external receiver asynchronously."""

from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.operators.dedup import deduplicate_events
from playtide.operators.deliveries import SUCCESS
from playtide.operators.joins import hint_shuffle_unless_small
from playtide.schemas import ARRIVAL_SCHEMA, ENRICHED_SCHEMA
from playtide.sinks.http import (
    BestEffortPoster,
    IdempotentSender,
    log_interrupted_calls,
)
from playtide.storage.table import Batch, Part, Table

PENDING_EVENT_SCHEMA = f"{ENRICHED_SCHEMA}, {ARRIVAL_SCHEMA}, attempts int"

_DELIVERY_KEY = ["event_id", "arrived_at"]


class Outbox:
    """Persists each event until it is acknowledged, with no expiry.

    The stream only appends events to the `fresh` table. A background thread posts them, so micro-batches
    never block on the receiver. Unacknowledged events move to the `held` table. If `retrying` is set, they
    are retried after each delivery in which no new event failed; otherwise they wait for `resend`.
    Only one process at a time may deliver from an outbox.
    """

    def __init__(
        self, folder: Folder, poster: BestEffortPoster, retrying: bool = False
    ):
        self.poster = poster
        self.retrying = retrying
        self.fresh = Table(folder / "fresh", PENDING_EVENT_SCHEMA)
        self.held = Table(folder / "held", PENDING_EVENT_SCHEMA)
        self._courier = ThreadPoolExecutor(1, "outbox")
        self._deliveries: deque[Future] = deque()

    def put(self, events: DataFrame, batch: Batch) -> None:
        self.fresh.append(events.withColumn("attempts", F.lit(0)), batch)

    def pending(self) -> DataFrame:
        return self.fresh.read().union(self.held.read())

    def wake(self) -> None:
        """Schedule a background delivery unless one is already queued. Re-raise errors from earlier deliveries."""
        while self._deliveries and self._deliveries[0].done():
            self._deliveries.popleft().result()
        if all(future.running() or future.done() for future in self._deliveries):
            self._deliveries.append(self._courier.submit(self.deliver))

    def wait(self) -> None:
        """Wait for all scheduled deliveries, then raise the first storage error, if any."""
        futures, self._deliveries = self._deliveries, deque()
        for error in filter(None, [future.exception() for future in futures]):
            raise error

    def deliver(self) -> None:
        failure_count = self._post_from(self.fresh, "outbox")
        if self.retrying and not failure_count:
            self._post_from(self.held, "retries")

    def resend(self, sender: IdempotentSender, run_at: datetime) -> int:
        """Resend `held` events individually and return the request count. Events that fail again stay in `held`."""
        if not (parts := self.held.reserve()):
            return 0
        failed_events = self.held.scan(parts)
        try:
            return sender.send(
                deduplicate_events(failed_events).drop("attempts"), run_at
            )
        finally:
            delivered = sender.history(run_at).filter("delivered")
            self.held.write(
                failed_events.join(delivered, "event_id", "left_anti"), replacing=parts
            )

    def _post_from(self, source: Table, writer: str) -> int:
        """Reconcile any interrupted delivery, then post the events in `source`. Return the unacknowledged count."""
        log_interrupted_calls(self.poster.log, batch := source.next_batch(writer))
        if self.poster.log.has(batch):
            self._settle(source, batch, source.reserve(), all_tried=False)
            batch = source.next_batch(writer)
        if not (parts := source.reserve()):
            return 0
        self.poster.post(source.scan(parts), batch, persevere=not self.retrying)
        return self._settle(source, batch, parts, all_tried=True)

    def _settle(
        self, source: Table, batch: Batch, parts: list[Part], all_tried: bool
    ) -> int:
        """Remove the batch's delivered events and move failed ones to `held`. `source` is updated last."""
        log = self.poster.log
        attempts = log.written_by(log.snapshot().receipt(batch)).select(
            *_DELIVERY_KEY, "attempt", "verdict"
        )
        events = source.scan(parts)
        # Each posted event has one log row, so matching counts mean all were delivered and none need joining.
        if (
            all_tried
            and attempts.filter(F.col("verdict") == SUCCESS).count() == events.count()
        ):
            events = source.scan([])
        with_status = events.join(
            hint_shuffle_unless_small(attempts), _DELIVERY_KEY, "left"
        )
        with_status = with_status.withColumn(
            "attempts", F.coalesce("attempt", "attempts")
        )
        unacked = with_status.filter(~F.col("verdict").eqNullSafe(SUCCESS))
        if source is self.held:
            return source.write(unacked, batch, replacing=parts).rows
        commit = self.held.write(
            unacked if all_tried else unacked.filter(F.col("verdict").isNotNull()),
            batch,
        )
        if all_tried:
            source.drop(parts, batch)
        else:
            source.write(
                unacked.join(self.held.written_by(commit), _DELIVERY_KEY, "left_anti"),
                batch,
                replacing=parts,
            )
        return commit.rows
