"""Incrementally join the event stream with the delivery log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import shifted
from playtide.operators.deliveries import successes
from playtide.operators.joins import lookup_join
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch, Table
from playtide.streaming.clock import TopicClock
from playtide.streaming.dedup import deduplicate_inserts
from playtide.streaming.runner import ViewJob


class DeliveryConfirmation(ViewJob):
    """Finds each event's first acknowledgement within `deadline` of its arrival.

    A stream-stream join would need watermarks, which drop rows when one stream runs far ahead and
    withhold the final events indefinitely. Instead, each side looks up the other in a state table:
    an event is stored as unconfirmed until it is acknowledged, and an acknowledgement is retained
    until the event stream has advanced `deadline` past its timestamp.
    """

    def __init__(
        self,
        folder: Folder,
        attempts: DataFrame,
        deadline: timedelta = timedelta(minutes=10),
    ):
        """`attempts` is the delivery log as a stream; the job is started on the CDC topic."""
        self.attempts = attempts
        self.deadline = deadline
        self.clock = TopicClock(folder / "clock")
        self.outcomes = KeyedTable(
            folder / "outcomes",
            "event_id bigint, arrived_at timestamp, confirmed_at timestamp",
            _first_confirmations,
        )
        self.early_successes = Table(
            folder / "early_successes",
            "event_id bigint, attempted_at timestamp",
            clock="attempted_at",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_inserts(stream, values=()).unionByName(
            successes(self.attempts), allowMissingColumns=True
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        events = rows.filter(F.col("arrived_at").isNotNull())
        new_acks = rows.filter(F.col("attempted_at").isNotNull()).select(
            "event_id", "attempted_at"
        )

        stored_outcomes = self.outcomes.lookup(new_acks.select("event_id"))
        arrivals = events.select("event_id", "arrived_at").unionByName(
            stored_outcomes.drop("confirmed_at")
        )
        all_acks = new_acks.unionByName(self.early_successes.read())
        within_deadline = F.col("attempted_at").between(
            F.col("arrived_at"), shifted("arrived_at", self.deadline)
        )
        confirmed = lookup_join(all_acks, arrivals, "event_id").filter(within_deadline)
        updates = confirmed.unionByName(events.select(*confirmed.columns))
        self.outcomes.merge(
            _first_confirmations(
                updates.withColumnRenamed("attempted_at", "confirmed_at")
            ),
            batch,
        )

        self.early_successes.append(new_acks, batch)
        if watermark := self.clock.advance(events):
            self.early_successes.expire(watermark - self.deadline)

    def result(self) -> DataFrame:
        return self.outcomes.read().withColumn(
            "overdue", F.col("confirmed_at").isNull()
        )


def _first_confirmations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id", "arrived_at").agg(
        F.min("confirmed_at").alias("confirmed_at")
    )
