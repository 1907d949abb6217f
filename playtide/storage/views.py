"""Tables backing the serving store: counters, latest events and minute buckets."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import epoch_micros, is_within_ttl, shifted
from playtide.functions.payloads import (
    bucket_key,
    counter_key,
    event_payload,
    latest_key,
    leaderboard_member,
)
from playtide.functions.reuse import built_once
from playtide.operators.buckets import (
    BUCKET_GENERATION_SCHEMA,
    is_bucket_within_ttl,
    bucket_lives,
    bucket_writes,
    get_latest_generations,
)
from playtide.operators.joins import semi_join_on_keys, hint_shuffle_unless_small
from playtide.operators.spans import merge_intervals
from playtide.runtime import run_concurrently
from playtide.schemas import (
    ARRIVAL_SCHEMA,
    ARRIVAL_ORDER,
    ENRICHED_SCHEMA,
    ENRICHED_COLUMNS,
)
from playtide.settings import BUCKET_TTL, LATEST_TTL
from playtide.sinks.key_value import (
    KeyValueStore,
    sorted_set_entry,
    publish,
    text_entry,
)
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch, ConcurrentRewriteError


class ServingViews:
    """Source-of-truth tables for the key-value store, which only receives their absolute values.

    The latest event per content ID is last-write-wins, regardless of `event_ts`. Ties on write time,
    as in a backfill, are broken by event ID.
    """

    def __init__(self, folder: Folder):
        self.contents = KeyedTable(
            folder / "contents",
            f"content_id bigint, counter bigint, latest struct<{ARRIVAL_SCHEMA}, {ENRICHED_SCHEMA}>",
            _combine_contents,
        )
        self.buckets = KeyedTable(
            folder / "buckets", BUCKET_GENERATION_SCHEMA, bucket_lives, clock="last_at"
        )

    def carry_over(self, counters: DataFrame) -> None:
        """Seed the counters from `carried_count`. Only the first call has an effect."""
        seed_df = counters.select(
            "content_id",
            F.col("carried_count").alias("counter"),
            F.lit(None).alias("latest"),
        )
        self.contents.merge(seed_df, Batch("carried-counters", 0))

    def apply(
        self, events: DataFrame, batch: Batch, store: KeyValueStore | None = None
    ) -> None:
        """Merge enriched events into the views, with `arrived_at` as write time, and publish the updated keys."""

        def update_contents() -> None:
            increments = events.select(
                "content_id", F.lit(1).alias("counter"), _as_latest()
            )
            commit = self.contents.merge(_combine_contents(increments), batch)
            if store:
                updated_ids = self.contents.written_by(commit).select("content_id")
                publish(
                    self.contents.lookup(updated_ids).select(_content_entries()), store
                )

        def update_buckets() -> None:
            commit = self.buckets.merge(bucket_writes(events), batch)
            if store:
                publish(
                    self._changed_members(self.buckets.written_by(commit)).select(
                        _bucket_entries()
                    ),
                    store,
                )

        run_concurrently(events.sparkSession, update_contents, update_buckets)

    def take_back_contents(
        self, retracted: DataFrame, remaining: DataFrame, batch: Batch
    ) -> None:
        """Subtract `retracted` from the counters, replacing any retracted latest event with the last in `remaining`."""
        if self.contents.has(batch):
            return
        parts = self.contents.reserve()
        stored = _combine_contents(self.contents.scan(parts))
        retracted_keys = retracted.select(
            "content_id",
            F.col("event_id").alias("latest_id"),
            F.lit(True).alias("gone"),
        ).distinct()
        latest = stored.withColumn("latest_id", F.col("latest.event_id"))
        flagged = latest.join(
            hint_shuffle_unless_small(retracted_keys),
            retracted_keys.columns[:2],
            "left",
        )
        decrements = retracted.groupBy("content_id").agg(F.count("*").alias("lost"))
        replacements = remaining.groupBy("content_id").agg(
            F.max(_as_latest()).alias("successor")
        )
        corrected = (
            flagged.join(decrements, "content_id", "left")
            .join(replacements, "content_id", "left")
            .select(
                "content_id",
                (F.col("counter") - F.coalesce("lost", F.lit(0))).alias("counter"),
                F.when(F.col("gone"), F.col("successor"))
                .otherwise(F.col("latest"))
                .alias("latest"),
            )
        )
        self.contents.write(corrected, batch, replacing=parts)

    def take_back_buckets(self, retracted: DataFrame, batch: Batch) -> None:
        """Subtract `retracted` events from the buckets that still include them, and drop members that reach zero."""
        if self.buckets.has(batch):
            return
        parts = self.buckets.reserve()
        # An event's write time lies within its original bucket generation, so its negated count merges into it.
        retractions = bucket_writes(retracted).withColumn(
            "event_count", -F.col("event_count")
        )
        generations = bucket_lives(self.buckets.scan(parts).unionByName(retractions))
        self.buckets.write(
            generations.filter(F.col("event_count") > 0), batch, replacing=parts
        )

    def latest_events(self, content_ids: DataFrame, as_of: datetime) -> DataFrame:
        """Return the latest event for each requested content ID, omitting missing or expired ones."""
        stored = self.contents.lookup(content_ids.select("content_id")).select(
            "latest.*"
        )
        return stored.filter(is_within_ttl("arrived_at", LATEST_TTL, as_of)).select(
            *ENRICHED_COLUMNS
        )

    def live_buckets(self, as_of: datetime) -> DataFrame:
        """Return the unexpired per-minute counts that the store would serve at `as_of`."""
        return get_latest_generations(
            self.buckets.read().filter(is_bucket_within_ttl(as_of))
        )

    def entries(self) -> DataFrame:
        """Return all entries that the store should contain."""
        return (
            self.contents.read()
            .select(_content_entries())
            .union(self.buckets.read().select(_bucket_entries()))
        )

    def release_expired(self, as_of: datetime) -> None:
        """Rewrite the bucket table to evict expired buckets, about once per TTL period."""
        parts = self.buckets.parts()
        if any(part.newest <= epoch_micros(as_of - BUCKET_TTL) for part in parts):
            unexpired = bucket_lives(self.buckets.scan(parts)).filter(
                is_bucket_within_ttl(as_of)
            )
            with suppress(ConcurrentRewriteError):
                self.buckets.write(unexpired, replacing=parts)

    def _changed_members(self, writes: DataFrame) -> DataFrame:
        """Return the bucket members that must be republished after a batch of writes.

        A late write can merge two generations after the store has evicted the earlier one. Such a
        merged generation always spans at least the TTL, so generations that long are republished in full.
        """
        stored = semi_join_on_keys(
            self.buckets.scan(self.buckets.parts()), writes.select("bucket_start")
        )
        write_markers = writes.withColumns(
            {"event_count": F.lit(0), "written": F.lit(1)}
        )
        intervals = stored.withColumn("written", F.lit(0)).union(write_markers)
        generations = merge_intervals(
            intervals, "bucket_start", BUCKET_TTL, ["event_count", "written"]
        )
        return generations.filter(
            (F.col("written") > 0)
            | (F.col("last_at") >= shifted("first_at", BUCKET_TTL))
        )


def _as_latest() -> Column:
    return F.struct(*ARRIVAL_ORDER, *ENRICHED_COLUMNS).alias("latest")


def _combine_contents(rows: DataFrame) -> DataFrame:
    return rows.groupBy("content_id").agg(
        *sum_columns("counter"), F.max("latest").alias("latest")
    )


@built_once
def _content_entries() -> Column:
    # The counter increases with every write to a content ID, so it doubles as the latest event's revision.
    counter = F.col("counter")
    count_entry = text_entry(counter_key(), counter, counter)
    latest_entry = text_entry(
        latest_key(),
        event_payload("latest"),
        counter,
        shifted("latest.arrived_at", LATEST_TTL),
    )
    return F.inline(
        F.when(F.col("latest").isNull(), F.array(count_entry)).otherwise(
            F.array(count_entry, latest_entry)
        )
    )


@built_once
def _bucket_entries() -> Column:
    entry = sorted_set_entry(
        bucket_key("bucket_start"),
        leaderboard_member(),
        F.col("event_count"),
        revision=F.unix_micros("last_at"),
        oldest_revision=F.unix_micros("first_at"),
        expires_at=shifted("last_at", BUCKET_TTL),
    )
    return F.inline(F.array(entry))
