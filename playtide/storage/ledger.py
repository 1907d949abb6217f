"""Deduplication ledger of accepted events, shared by streaming and backfill jobs."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import shifted
from playtide.operators.dedup import accepted_copies, get_unexpired_markers, unseen
from playtide.operators.enrich import enrich
from playtide.operators.joins import semi_join_on_keys, hint_shuffle_unless_small
from playtide.runtime import empty_dataframe
from playtide.storage.analytics import STORED_EVENT_SCHEMA
from playtide.storage.table import Batch, Part, CommitResult, Table

_MARKER_COLUMNS = ("event_id", "arrived_at")


class Claim(NamedTuple):
    """The events that a batch has claimed and is responsible for delivering."""

    batch: Batch
    events: DataFrame

    def filled_from(self, events: DataFrame) -> "Claim":
        """Join an id-only claim back to its deduplicated source events to restore the remaining columns."""
        claimed = hint_shuffle_unless_small(self.events.select(*_MARKER_COLUMNS))
        return self._replace(events=events.drop("arrived_at").join(claimed, "event_id"))


class _ClaimTable(Table):
    def _condense(self, df: DataFrame) -> DataFrame:
        return _add_missing_columns(
            super()._condense(df.select(*_MARKER_COLUMNS)), self
        )


class SeenLedger:
    """Deduplicates events across writers by assigning each event id to one writer.

    A writer that fails after committing a claim reads it back and resumes delivery. Live streams store
    full events in their claims to avoid a join; other writers claim ids only, and compaction keeps only
    the marker columns. Concurrency is optimistic: if two writers claim the same id, the first commit
    wins, and the other writer detects the conflict from the table history, including on a rerun.

    A marker suppresses duplicates of its id for `ttl`, or indefinitely if `ttl` is None.
    """

    def __init__(self, folder: Folder, ttl: timedelta | None):
        self.lifetime = ttl
        self.table = _ClaimTable(folder, STORED_EVENT_SCHEMA, clock="arrived_at")

    def markers(self) -> DataFrame:
        return self._markers_in(self.table.parts())

    def adopt(self, markers: DataFrame) -> None:
        """Import markers from an external store."""
        self.table.append(self._as_rows(markers))

    def claim_events(self, events: DataFrame, batch: Batch) -> Claim | None:
        """Make an id-only claim for events not suppressed by a marker. `events` must already be deduplicated."""
        return self._claim(
            batch,
            lambda markers: unseen(
                events.select(*_MARKER_COLUMNS), markers, self.lifetime
            ),
        )

    def claim_copies(
        self, events: DataFrame, batch: Batch, catalog: DataFrame | None = None
    ) -> Claim | None:
        """Claim events from a micro-batch that may contain duplicate ids.

        If `catalog` is given, accepted events are enriched before the claim is written.
        """

        def select_accepted(markers: DataFrame) -> DataFrame:
            accepted = accepted_copies(
                events,
                semi_join_on_keys(markers, events.select("event_id")),
                self.lifetime,
            )
            return accepted if catalog is None else enrich(accepted, catalog)

        return self._claim(batch, select_accepted)

    def last_claim(self, writer: str) -> Claim | None:
        """Return the writer's most recent claim, so delivery can resume after a restart."""
        commit = self.table.snapshot().receipts.get(writer)
        return (
            self._winnings(Batch(writer, commit.batch_number), commit)
            if commit
            else None
        )

    def release_expired(self, as_of: datetime) -> None:
        """Drop files whose markers have all expired, without reading or rewriting any data."""
        if self.lifetime is not None:
            self.table.expire(as_of - self.lifetime)

    def shrink(self, as_of: datetime) -> DataFrame:
        """Compact the ledger to one unexpired marker per id. Requires a TTL.

        Return the retained markers with the number of rows dropped for each.
        """
        parts = self.table.reserve()
        markers = self._markers_in(parts)
        commit = self.table.write(
            self._as_rows(get_unexpired_markers(markers, as_of, self.lifetime)),
            replacing=parts,
        )
        retained = self.table.written_by(commit).select(
            "event_id", F.col("arrived_at").alias("claimed_at")
        )
        return retained.join(markers.groupBy("event_id").count(), "event_id").select(
            "event_id",
            "claimed_at",
            shifted("claimed_at", self.lifetime).alias("expires_at"),
            (F.col("count") - 1).alias("rows_dropped"),
        )

    def _claim(
        self, batch: Batch, select_accepted: Callable[[DataFrame], DataFrame]
    ) -> Claim | None:
        snapshot = self.table.snapshot()
        commit = snapshot.receipt(batch)
        if commit is None:
            accepted = select_accepted(self._markers_in(snapshot.parts))
            commit = self.table.write(
                _add_missing_columns(accepted, self.table), batch, based_on=snapshot
            )
        return self._winnings(batch, commit)

    def _winnings(self, batch: Batch, commit: CommitResult) -> Claim | None:
        """Return the batch's claim, excluding ids that others claimed between its snapshot read and its commit."""
        if not commit.rows:
            return None
        events = self.table.written_by(commit)
        if concurrent_parts := self.table.parts_added(
            commit.based_on, commit.version - 1
        ):
            events = unseen(events, self._markers_in(concurrent_parts), self.lifetime)
        return Claim(batch, events)

    def _markers_in(self, parts: Sequence[Part]) -> DataFrame:
        return self.table.scan(parts).select(
            "event_id", F.col("arrived_at").alias("claimed_at")
        )

    def _as_rows(self, markers: DataFrame) -> DataFrame:
        return _add_missing_columns(
            markers.select("event_id", F.col("claimed_at").alias("arrived_at")),
            self.table,
        )


def _add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any table columns missing from `df`, filled with nulls."""
    return df.unionByName(
        empty_dataframe(df.sparkSession, table.schema), allowMissingColumns=True
    )
