"""The standard layout of all stored tables under one root folder."""

from functools import cached_property

from playtide.folders import Folder
from playtide.schemas import CATALOG_SCHEMA, CONTENT_LOADS_SCHEMA, MINUTE_BUCKETS_SCHEMA
from playtide.settings import SEEN_TTL
from playtide.sinks.http import CALL_LOG_SCHEMA, BestEffortPoster
from playtide.sinks.receivers import Receiver
from playtide.sinks.stand_ins import FolderReceiver, FolderStore
from playtide.storage.analytics import QUARANTINED_MESSAGE_SCHEMA, AnalyticsTable
from playtide.storage.board import Leaderboard
from playtide.storage.ledger import SeenLedger
from playtide.storage.outbox import Outbox
from playtide.storage.table import Table
from playtide.storage.views import ServingViews


class Warehouse:
    """Provides the tables under a root folder. Jobs using the same folder share them, even across processes."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @cached_property
    def analytics(self) -> AnalyticsTable:
        return AnalyticsTable(self.folder / "analytics")

    @cached_property
    def quarantine(self) -> Table:
        return Table(self.folder / "quarantine", QUARANTINED_MESSAGE_SCHEMA)

    @cached_property
    def ledger(self) -> SeenLedger:
        """Deduplication ledger of the event IDs accepted in the last 24 hours."""
        return SeenLedger(self.folder / "seen", SEEN_TTL)

    @cached_property
    def stored_ids(self) -> SeenLedger:
        """Deduplication ledger with no TTL, for jobs that must store each event exactly once."""
        return SeenLedger(self.folder / "stored_ids", None)

    @cached_property
    def views(self) -> ServingViews:
        return ServingViews(self.folder / "serving")

    @cached_property
    def calls(self) -> Table:
        return Table(self.folder / "calls", CALL_LOG_SCHEMA, clock="attempted_at")

    @cached_property
    def minute_buckets(self) -> Table:
        return Table(self.folder / "minute_buckets", MINUTE_BUCKETS_SCHEMA)

    @cached_property
    def board(self) -> Leaderboard:
        return Leaderboard(self.folder / "board")

    @cached_property
    def catalog(self) -> Table:
        return Table(self.folder / "catalog", f"{CATALOG_SCHEMA}, origin string")

    @cached_property
    def rejected_lines(self) -> Table:
        return Table(
            self.folder / "rejected_lines", f"{CONTENT_LOADS_SCHEMA}, reason string"
        )

    @cached_property
    def purge_requests(self) -> Table:
        return Table(self.folder / "purge_requests", "user_id bigint")

    def outbox(self, receiver: Receiver, retrying: bool = False) -> Outbox:
        return Outbox(
            self.folder / "outbox", BestEffortPoster(receiver, self.calls), retrying
        )

    @property
    def stand_in_store(self) -> FolderStore:
        return FolderStore((self.folder / "stand_in_store").uri)

    @property
    def stand_in_receiver(self) -> FolderReceiver:
        return FolderReceiver((self.folder / "stand_in_receiver").uri)
