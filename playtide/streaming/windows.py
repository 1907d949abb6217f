"""Streaming aggregates over ten-minute windows: rankings, distinct users and spike detection.

Late events update their windows. Each job recomputes only the windows affected by a batch and
upserts them with a new revision, which replaces earlier rows with the same keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import MINUTE, period_start, shifted, time_steps
from playtide.operators.buckets import (
    add_buckets,
    minute_buckets,
    sliding_scores,
    explode_window_ends,
)
from playtide.operators.changes import decode_messages, valid_inserts
from playtide.operators.ranking import top_content_per_group
from playtide.operators.sketches import user_sketch
from playtide.schemas import MINUTE_BUCKETS_SCHEMA
from playtide.settings import LEADERBOARD_WINDOW_MINUTES, LEADERBOARD_SIZE
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch
from playtide.streaming.dedup import DeduplicatedEventsJob
from playtide.streaming.runner import ViewJob


class UpsertTable(KeyedTable):
    """A table that supports upserts by keeping the latest revision of each key."""

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        super().__init__(folder, f"{schema}, revision bigint", self._newest)
        self._keys = keys

    def upsert(self, rows: DataFrame, batch: Batch) -> None:
        self.merge(rows.withColumn("revision", F.lit(self.snapshot().version)), batch)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in rows.columns if name not in self._keys))
        return (
            rows.groupBy(*self._keys)
            .agg(F.max_by(values, "revision").alias("row"))
            .select(*self._keys, "row.*")
        )


class SlidingTopContent(DeduplicatedEventsJob):
    """Ranks the top content in sliding windows that end on each minute boundary."""

    values = ("content_id", "event_ts")

    def __init__(
        self,
        folder: Folder,
        minutes: int = LEADERBOARD_WINDOW_MINUTES,
        places: int = LEADERBOARD_SIZE,
    ):
        self.minutes = minutes
        self.places = places
        self.buckets = KeyedTable(
            folder / "buckets", MINUTE_BUCKETS_SCHEMA, add_buckets
        )
        # A ranking never shrinks, so upserting by rank overwrites any content that is no longer in the top N.
        self.rankings = UpsertTable(
            folder / "rankings",
            "window_end timestamp, place int, content_id bigint, score bigint",
            keys=["window_end", "place"],
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        increments = self.buckets.written_by(
            self.buckets.merge(minute_buckets(rows), batch)
        )
        starts = increments.select("bucket_start").distinct()
        radius = self.minutes - 1
        neighbors = starts.select(
            F.explode(time_steps("bucket_start", MINUTE, -radius, radius)).alias(
                "bucket_start"
            )
        )
        scores = sliding_scores(self.buckets.lookup(neighbors), self.minutes)
        updated_scores = scores.join(
            starts.select(explode_window_ends(self.minutes)), "window_end", "left_semi"
        )
        self.rankings.upsert(
            top_content_per_group(updated_scores, ["window_end"], self.places), batch
        )

    def result(self) -> DataFrame:
        return self.rankings.read().drop("revision")


class WindowAudience(ViewJob):
    """Estimates distinct users per sliding window, keeping one fixed-size HyperLogLog sketch per window as state."""

    def __init__(self, folder: Folder, minutes: int = LEADERBOARD_WINDOW_MINUTES):
        self.minutes = minutes
        self.estimates = UpsertTable(
            folder / "estimates",
            "window_end timestamp, inserts bigint, approx_users bigint",
            keys=["window_end"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window = F.window("event_ts", f"{self.minutes} minutes", "1 minute")
        return (
            valid_inserts(decode_messages(stream))
            .groupBy(window)
            .agg(
                F.count("*").alias("inserts"),
                F.hll_sketch_estimate(user_sketch()).alias("approx_users"),
            )
            .select(F.col("window.end").alias("window_end"), "inserts", "approx_users")
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.estimates.upsert(rows, batch)

    def result(self) -> DataFrame:
        return self.estimates.read().drop("revision")


class TrendingSpikes(ViewJob):
    """Flags content whose event count spikes between consecutive windows. Accepts out-of-order events."""

    def __init__(
        self,
        folder: Folder,
        width: timedelta = 10 * MINUTE,
        min_events: int = 10,
        spike_factor: int = 3,
    ):
        self.width = width
        self.min_events = min_events
        self.factor = spike_factor
        schema = "window_start timestamp, content_id bigint, event_count bigint, previous_count bigint"
        self.counts = KeyedTable(folder / "counts", schema, _sum_window_counts)
        self.flags = UpsertTable(
            folder / "flags",
            f"{schema}, flagged boolean",
            keys=["window_start", "content_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            period_start("event_ts", self.width).alias("window_start"), "content_id"
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        # Each event adds to `event_count` in its own window and to `previous_count` in the next window.
        window_counts = rows.groupBy("window_start", "content_id").agg(
            F.count("*").alias("event_count")
        )
        lagged_counts = window_counts.select(
            shifted("window_start", self.width).alias("window_start"),
            "content_id",
            F.col("event_count").alias("previous_count"),
        )
        increments = _sum_window_counts(
            window_counts.unionByName(lagged_counts, allowMissingColumns=True).fillna(0)
        )
        updated_keys = self.counts.written_by(
            self.counts.merge(increments, batch)
        ).select("window_start", "content_id")

        # Counts only increase, so previously flagged rows still pass this filter and can have their flag cleared.
        candidates = self.counts.lookup(updated_keys).filter(
            F.col("event_count") >= self.min_events
        )
        is_spike = F.col("event_count") >= self.factor * F.col("previous_count")
        self.flags.upsert(candidates.withColumn("flagged", is_spike), batch)

    def result(self) -> DataFrame:
        return self.flags.read().filter("flagged").drop("flagged", "revision")


def _sum_window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "content_id").agg(
        *sum_columns("event_count", "previous_count")
    )
