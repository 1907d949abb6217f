"""Backfill historical events from the source table into the same sinks as the streaming job."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from playtide.functions.clock import parse_instant, within
from playtide.operators.dedup import unseen
from playtide.storage.analytics import as_backfilled
from playtide.storage.destinations import Destinations
from playtide.storage.ledger import Claim, SeenLedger

log = logging.getLogger(__name__)


@dataclass
class Backfill:
    """Backfill events that are not in the deduplication ledger.

    Can run concurrently with a stream and makes no HTTP calls. If a run fails, rerun the same range:
    the retry first delivers the events claimed by the failed run.
    """

    ledger: SeenLedger
    destinations: Destinations

    def run_range(
        self,
        events: DataFrame,
        catalog: DataFrame,
        start: str,
        end: str,
        run_at: datetime,
    ) -> int:
        """Backfill the range [start, end), given as ISO 8601 strings, and return the number of rows inserted."""
        start_ts = parse_instant(start)
        end_ts = parse_instant(end)
        if start_ts > end_ts:
            raise ValueError(f"The range starts at {start}, after its end {end}.")
        writer_id = f"backfill {start_ts.isoformat()} {end_ts.isoformat()}"
        return self._run(
            writer_id,
            events.filter(within("event_ts", start_ts, end_ts)),
            catalog,
            run_at,
        )

    def run_all(self, events: DataFrame, catalog: DataFrame, run_at: datetime) -> int:
        """Backfill the full history and return the number of rows inserted."""
        return self._run("backfill all", events, catalog, run_at)

    def _run(
        self, writer_id: str, events: DataFrame, catalog: DataFrame, run_at: datetime
    ) -> int:
        backfill_events = as_backfilled(events, run_at)
        inserted_count = self._deliver(
            self.ledger.last_claim(writer_id), backfill_events, catalog
        )
        claim = self.ledger.claim_events(
            self._candidates(backfill_events), self.ledger.table.next_batch(writer_id)
        )
        inserted_count += self._deliver(claim, backfill_events, catalog)
        log.info("%s inserted %d rows.", writer_id, inserted_count)
        return inserted_count

    def _candidates(self, backfill_events: DataFrame) -> DataFrame:
        return backfill_events

    def _deliver(
        self, claim: Claim | None, backfill_events: DataFrame, catalog: DataFrame
    ) -> int:
        return self.destinations.deliver(
            claim and claim.filled_from(backfill_events), catalog
        )


@dataclass
class ExactlyOnceBackfill(Backfill):
    """Backfill only events that have never been stored, using the permanent ledger as `ledger`.

    Events are also claimed in `recent`, the 24-hour ledger, so this job and the fan-out stream
    deduplicate against each other.
    """

    recent: SeenLedger

    def _run(
        self, writer_id: str, events: DataFrame, catalog: DataFrame, run_at: datetime
    ) -> int:
        return super()._run(f"{writer_id} exactly once", events, catalog, run_at)

    def _candidates(self, backfill_events: DataFrame) -> DataFrame:
        return unseen(backfill_events, self.destinations.analytics.event_ids(), None)

    def _deliver(
        self, claim: Claim | None, backfill_events: DataFrame, catalog: DataFrame
    ) -> int:
        return super()._deliver(
            claim and self.recent.claim_events(claim.events, claim.batch),
            backfill_events,
            catalog,
        )
