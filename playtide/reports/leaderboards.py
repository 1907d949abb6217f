"""Reports that recompute the ten-minute leaderboard over the full event history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.clock import (
    MINUTE,
    timestamp_literal,
    to_micros,
    period_index,
    period_start,
    shifted,
)
from playtide.functions.metrics import is_play
from playtide.operators.buckets import (
    bucket_lives,
    bucket_writes,
    minute_buckets,
    sliding_scores,
    explode_window_ends,
)
from playtide.operators.ranking import top_content_per_group, top_per_group
from playtide.runtime import materialize
from playtide.settings import LEADERBOARD_WINDOW_MINUTES, BUCKET_TTL


def board_tenure(events: DataFrame) -> DataFrame:
    """Summarize each content item's time listed and best rank across the per-minute leaderboards."""
    leaderboards = top_content_per_group(
        sliding_scores(minute_buckets(events)), ["window_end"]
    )
    # Gaps and islands: an item has at most one row per minute, so minute - row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("content_id").orderBy("window_end")
    )
    streaks = (
        leaderboards.withColumn(
            "streak", period_index("window_end", MINUTE) - row_number
        )
        .groupBy("content_id", "streak")
        .agg(
            F.count("*").alias("minutes"),
            F.count_if(F.col("place") == 1).alias("minutes_first"),
            F.min("place").alias("best_place"),
            F.min("window_end").alias("listed_at"),
        )
    )
    return streaks.groupBy("content_id").agg(
        F.sum("minutes").alias("minutes_on_board"),
        F.sum("minutes_first").alias("minutes_first"),
        F.min("best_place").alias("best_place"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("minutes").alias("longest_streak"),
    )


def exclude_bursts(
    events: DataFrame, limit: int = 10, span: timedelta = MINUTE
) -> DataFrame:
    """Keep events whose user has at most `limit` events in the trailing `span`, including the event's timestamp.

    Events are bucketed into slots of length `span`. Only a user's first `limit` + 1 events per slot need
    checking, since later ones are always in a burst, and only the last `limit` can affect the next slot.
    This bounds the sliding count's input to about twice the limit, regardless of a bot's event rate.
    """
    bucketed = events.select(
        "user_id",
        "content_id",
        "event_ts",
        period_index("event_ts", span).alias("slot"),
    )
    earliest = top_per_group(bucketed, ["user_id", "slot"], ["event_ts"], limit + 1)
    latest = top_per_group(
        bucketed.drop("content_id"), ["user_id", "slot"], [F.desc("event_ts")], limit
    )
    candidates = earliest.unionByName(
        latest.withColumn("slot", F.col("slot") + 1), allowMissingColumns=True
    )

    slot_window = Window.partitionBy("user_id", "slot").orderBy(
        F.unix_micros("event_ts")
    )
    recent_count = F.count("*").over(slot_window.rangeBetween(1 - to_micros(span), 0))
    within_limit = (F.col("recent") <= limit) & F.col("content_id").isNotNull()
    return (
        candidates.withColumn("recent", recent_count)
        .filter(within_limit)
        .select("user_id", "content_id", "event_ts")
    )


def burst_filtered_leaderboards(
    events: DataFrame, width: timedelta = LEADERBOARD_WINDOW_MINUTES * MINUTE
) -> DataFrame:
    """Build a leaderboard per tumbling window with bursts excluded, and include each item's unfiltered count."""

    def count_per_window(df: DataFrame, count_col: str) -> DataFrame:
        window_start = period_start("event_ts", width).alias("window_start")
        return df.groupBy(window_start, "content_id").agg(F.count("*").alias(count_col))

    leaderboards = top_content_per_group(
        count_per_window(exclude_bursts(events), "score"), ["window_start"]
    )
    with_raw_scores = leaderboards.join(
        count_per_window(events, "raw_score"), ["window_start", "content_id"]
    )
    return with_raw_scores.select(
        "window_start", "place", "content_id", "score", "raw_score"
    )


def rapid_players(
    events: DataFrame, min_plays: int = 21, span: timedelta = MINUTE
) -> DataFrame:
    """Return the `user_id` of each user with at least `min_plays` plays in an interval shorter than `span`.

    Plays are bucketed into slots of length `span`. Each slot is capped at `min_plays` rows per user,
    which is enough to qualify. Any other qualifying sequence falls within two adjacent slots.
    """
    bucketed = events.filter(is_play()).select(
        "user_id", "event_ts", period_index("event_ts", span).alias("slot")
    )
    capped = top_per_group(bucketed, ["user_id", "slot"], ["event_ts"], min_plays)
    exploded = capped.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    sequence_start = F.lag("event_ts", min_plays - 1).over(
        Window.partitionBy("user_id", "slot").orderBy("event_ts")
    )
    flagged = exploded.withColumn(
        "rapid", F.col("event_ts") < shifted(sequence_start, span)
    )
    return flagged.filter("rapid").select("user_id").distinct()


def compare_live_leaderboard(
    streamed: DataFrame, events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compare the live and source leaderboards at the end of each minute from `start` to `end`, inclusive.

    `streamed` must have one row per event and an `arrived_at` column.
    """
    window_end = F.col("window_end")
    in_range = (window_end > timestamp_literal(start)) & (
        window_end <= timestamp_literal(end + MINUTE)
    )
    live, source = (
        top_content_per_group(scores.filter(in_range), ["window_end"])
        .drop("score")
        .withColumnRenamed("place", name)
        for name, scores in (
            ("live", _live_scores(streamed)),
            ("source", sliding_scores(minute_buckets(events))),
        )
    )
    counts = {
        "live_members": F.count("live"),
        "source_members": F.count("source"),
        "shared_members": F.count(F.col("live") + F.col("source")),
        "same_places": F.count_if(F.col("live") == F.col("source")),
    }
    leaders = (
        F.max(F.when(F.col(name) == 1, F.col("content_id"))).alias(f"{name}_leader")
        for name in ("live", "source")
    )
    return (
        live.join(source, ["window_end", "content_id"], "full")
        .groupBy(shifted("window_end", -MINUTE).alias("minute_start"))
        .agg(
            *(count.cast("int").alias(name) for name, count in counts.items()), *leaders
        )
    )


def _live_scores(streamed: DataFrame) -> DataFrame:
    """Reconstruct the serving store's window scores, counting each write from arrival until its bucket expires."""
    # Use a composite key to distinguish writes by both content ID and arrival minute.
    write_key = F.struct(
        "content_id", period_start("arrived_at", MINUTE).alias("arrived_in")
    )
    lifetimes = bucket_lives(
        materialize(bucket_writes(streamed.withColumn("content_id", write_key)))
    )
    window_end = F.col("window_end")
    is_visible = (window_end > F.col("content_id.arrived_in")) & (
        window_end <= shifted("last_at", BUCKET_TTL)
    )
    return (
        lifetimes.select("*", explode_window_ends())
        .filter(is_visible)
        .groupBy("window_end", F.col("content_id.content_id").alias("content_id"))
        .agg(F.sum("event_count").alias("score"))
    )
