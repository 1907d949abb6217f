"""Delivery of a writer's claimed events to the configured sinks."""

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtide.operators.enrich import enrich
from playtide.runtime import cached
from playtide.sinks.key_value import KeyValueStore
from playtide.storage.analytics import EventSink
from playtide.storage.ledger import Claim
from playtide.storage.views import ServingViews


@dataclass
class Destinations:
    """Sinks for claimed events: an analytics table, serving views, and the store the views are published to."""

    analytics: EventSink | None = None
    views: ServingViews | None = None
    store: KeyValueStore | None = None

    def deliver(self, claim: Claim | None, catalog: DataFrame) -> int:
        """Enrich and write a claim's events, resuming any partial delivery. Return the number of rows inserted."""
        # The analytics table is written last, so a batch committed there has been fully delivered.
        if claim is None or (self.analytics and self.analytics.has(claim.batch)):
            return 0
        with (cached if self.views else nullcontext)(claim.events) as events:
            enriched = enrich(events, catalog)
            if self.views:
                self.views.apply(enriched, claim.batch, self.store)
            return self.analytics.append(enriched, claim.batch) if self.analytics else 0
