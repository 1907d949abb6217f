"""Per-minute event counts and the ten-minute window scores aggregated from them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import (
    MINUTE,
    is_within_ttl,
    period_index,
    period_start,
    time_steps,
    within,
)
from playtide.operators.spans import merge_intervals
from playtide.settings import LEADERBOARD_WINDOW_MINUTES, BUCKET_TTL


def bucket_start() -> Column:
    """Return the event time truncated to the UTC minute, regardless of arrival time."""
    return period_start("event_ts", MINUTE).alias("bucket_start")


def minute_buckets(events: DataFrame, weight: int = 1) -> DataFrame:
    """Count events per minute and content ID. Each event adds `weight`, regardless of type or duration."""
    return events.groupBy(bucket_start(), "content_id").agg(
        (F.count("*") * weight).alias("event_count")
    )


def add_buckets(buckets: DataFrame) -> DataFrame:
    """Sum partial counts by minute and content ID."""
    return buckets.groupBy("bucket_start", "content_id").agg(
        *sum_columns("event_count")
    )


def trailing_range(
    as_of: datetime, minutes: int = LEADERBOARD_WINDOW_MINUTES
) -> tuple[datetime, datetime]:
    """Return the start and end of the minute-aligned trailing window whose last minute contains `as_of`."""
    end = as_of.replace(second=0, microsecond=0) + MINUTE
    return end - minutes * MINUTE, end


def trailing_scores(
    buckets: DataFrame, as_of: datetime, minutes: int = LEADERBOARD_WINDOW_MINUTES
) -> DataFrame:
    """Sum event counts per content ID over the trailing window at `as_of`."""
    recent_buckets = buckets.filter(
        within("bucket_start", *trailing_range(as_of, minutes))
    )
    return recent_buckets.groupBy("content_id").agg(F.sum("event_count").alias("score"))


def explode_window_ends(minutes: int = LEADERBOARD_WINDOW_MINUTES) -> Column:
    """Generate one `window_end` row for each sliding window that contains `bucket_start`."""
    return F.explode(time_steps("bucket_start", MINUTE, 1, minutes)).alias("window_end")


def sliding_scores(
    buckets: DataFrame, minutes: int = LEADERBOARD_WINDOW_MINUTES
) -> DataFrame:
    """Sum event counts per content ID over sliding windows with a one-minute slide.

    Windows are aggregated in blocks of `minutes`, with one column per window. A bucket contributes to
    at most two blocks, so it is shuffled twice rather than once per window.
    """
    minute = F.col("minute")
    block_start = minute - F.pmod(minute, F.lit(minutes))
    block_offset = minute - F.col("block")
    scores = [
        F.sum(F.when(block_offset.between(n - minutes + 1, n), F.col("event_count")))
        for n in range(minutes)
    ]
    window_end = F.timestamp_seconds((F.col("block") + F.col("last_minute") + 1) * 60)
    return (
        buckets.withColumn("minute", period_index("bucket_start", MINUTE))
        .withColumn("block", F.explode(F.array(block_start, block_start + minutes)))
        .groupBy("content_id", "block")
        .agg(F.array(*scores).alias("scores"))
        .select(
            "content_id", "block", F.posexplode("scores").alias("last_minute", "score")
        )
        .filter(F.col("score").isNotNull())
        .select(window_end.alias("window_end"), "content_id", "score")
    )


# One row per bucket generation and content ID. `first_at` and `last_at` are the generation's first and last writes.
BUCKET_GENERATION_SCHEMA = "bucket_start timestamp, content_id bigint, first_at timestamp, last_at timestamp, event_count bigint"


def bucket_writes(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into bucket writes by arrival time, as input for `bucket_lives`."""
    ttl_slot = period_start("arrived_at", BUCKET_TTL).alias("slot")
    return (
        events.groupBy(bucket_start(), "content_id", ttl_slot)
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            F.count("*").alias("event_count"),
        )
        .drop("slot")
    )


def bucket_lives(writes: DataFrame) -> DataFrame:
    """Group writes into generations. The TTL covers the whole bucket, and a write after expiry recreates it."""
    return merge_intervals(writes, "bucket_start", BUCKET_TTL, ["event_count"])


def is_bucket_within_ttl(as_of: datetime) -> Column:
    return is_within_ttl("last_at", BUCKET_TTL, as_of)


def get_latest_generations(generations: DataFrame) -> DataFrame:
    """Return the rows of each bucket's latest generation, which is the stored state after all writes."""
    latest_starts = generations.groupBy("bucket_start").agg(
        F.max("first_at").alias("first_at")
    )
    return generations.join(latest_starts, ["bucket_start", "first_at"], "left_semi")
