"""Streaming per-minute counts with three late-data policies: no expiry, TTL expiry and side output."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import MINUTE, minute_text, shifted
from playtide.operators.buckets import (
    BUCKET_GENERATION_SCHEMA,
    add_buckets,
    is_bucket_within_ttl,
    bucket_lives,
    bucket_start,
    bucket_writes,
    minute_buckets,
)
from playtide.runtime import cached, run_concurrently
from playtide.schemas import ARRIVAL_SCHEMA, EVENT_SCHEMA, MINUTE_BUCKETS_SCHEMA
from playtide.settings import BUCKET_TTL
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch, Table
from playtide.streaming.clock import TopicClock
from playtide.streaming.dedup import DeduplicatedEventsJob


class MinuteCounts(DeduplicatedEventsJob):
    """Counts events per event-time minute, however late they arrive. Buckets never expire."""

    values = ("content_id", "event_ts")

    def __init__(self, folder: Folder):
        self.buckets = KeyedTable(
            folder / "buckets", MINUTE_BUCKETS_SCHEMA, add_buckets
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.buckets.merge(minute_buckets(rows), batch)

    def result(self) -> DataFrame:
        minute_key = minute_text("bucket_start").alias("minute_key")
        return self.buckets.read().select(
            "bucket_start", "content_id", minute_key, "event_count"
        )


class ExpiringBuckets(DeduplicatedEventsJob):
    """Retains buckets written in the last 15 minutes and moves expired ones to a log table."""

    values = ("content_id", "event_ts")

    def __init__(self, folder: Folder):
        self.live = Table(folder / "live", BUCKET_GENERATION_SCHEMA)
        self.expired = Table(folder / "expired", BUCKET_GENERATION_SCHEMA)
        self.clock = TopicClock(folder / "clock")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        is_live = is_bucket_within_ttl(self.clock.advance(rows))
        with cached(
            bucket_lives(bucket_writes(rows).unionByName(self.live.read()))
        ) as generations:
            # Commit the live table last, so that a replayed batch starts from the same state.
            self.expired.append(generations.filter(~is_live), batch)
            self.live.replace(generations.filter(is_live), batch)

    def result(self) -> DataFrame:
        """Summarize all bucket generations, expired or live. Data from a late partition may have merged some."""
        generations = _summarize_bucket_lifetimes(
            bucket_lives(self.expired.read().union(self.live.read()))
        )
        generation_number = F.row_number().over(
            Window.partitionBy("bucket_start").orderBy("opened_at")
        )
        return generations.select(
            "bucket_start", generation_number.alias("life"), *generations.columns[1:]
        )


class LateEventSplit(DeduplicatedEventsJob):
    """Closes each one-minute window after a grace period and routes late events to a side table.

    Lateness is based on the broker timestamp rather than a watermark, so client clock skew
    can't close a window early, and the split doesn't depend on batch boundaries.
    """

    def __init__(self, folder: Folder, grace: timedelta = timedelta(minutes=15)):
        self.grace = grace
        self.on_time = KeyedTable(
            folder / "on_time", MINUTE_BUCKETS_SCHEMA, add_buckets
        )
        self.late = Table(folder / "late", f"{EVENT_SCHEMA}, {ARRIVAL_SCHEMA}")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        is_late = F.col("arrived_at") >= shifted(bucket_start(), MINUTE + self.grace)
        run_concurrently(
            rows.sparkSession,
            lambda: self.on_time.merge(minute_buckets(rows.filter(~is_late)), batch),
            lambda: self.late.append(rows.filter(is_late), batch),
        )

    def result(self) -> DataFrame:
        """Return per-minute counts of on-time events and of late events pending correction."""
        on_time = (
            self.on_time.read()
            .groupBy("bucket_start")
            .agg(F.sum("event_count").alias("on_time_events"))
        )
        late = (
            self.late.read()
            .groupBy(bucket_start())
            .agg(
                F.count("*").alias("late_events"),
                F.count_distinct("content_id").alias("late_contents"),
                F.max("arrived_at").alias("last_late_at"),
            )
        )
        return on_time.join(late, "bucket_start", "full").fillna(0)


def _summarize_bucket_lifetimes(generations: DataFrame) -> DataFrame:
    opened_at = F.col("first_at")
    expires_at = shifted("last_at", BUCKET_TTL)
    return generations.groupBy(
        "bucket_start", opened_at.alias("opened_at"), expires_at.alias("expires_at")
    ).agg(
        F.count("*").alias("members"),
        F.sum("event_count").alias("event_count"),
        F.max("event_count").alias("top_score"),
    )
