"""Sessionization of a stream of viewing events that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import MICROSECOND, period_index, shifted
from playtide.functions.metrics import engagement_seconds
from playtide.operators.joins import lookup_join
from playtide.operators.spans import merge_intervals
from playtide.runtime import cached
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch
from playtide.streaming.runner import ViewJob

# Maximum number of users per batch whose late events are looked up by user id.
MAX_LOOKBACK_OUTLIERS = 256

_TOTAL_COLUMNS = ("event_count", "duration_ms")


class UserSessions(ViewJob):
    """Groups each user's events into sessions that end after more than `gap` of inactivity.

    Spark's `session_window` sorts all of a user's events in one task, can't count distinct content ids
    and needs a watermark that would drop late events. Instead, `activity` stores totals per user, time
    interval and content id, and each batch uses it to recompute only the sessions it may have changed.
    """

    def __init__(self, folder: Folder, gap: timedelta = timedelta(minutes=30)):
        self.gap = gap
        self.activity = KeyedTable(
            folder / "activity",
            "user_id bigint, content_id bigint, first_at timestamp, last_at timestamp, "
            "event_count bigint, duration_ms bigint",
            self._merge_activity,
        )
        self.sessions = KeyedTable(
            folder / "sessions",
            "user_id bigint, session_start timestamp, session_end timestamp, "
            "event_count bigint, contents bigint, engagement_seconds double",
            _drop_superseded_sessions,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_id", "content_id", "event_ts", "duration_ms")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        intervals = rows.groupBy(
            "user_id", "content_id", period_index("event_ts", self.gap).alias("slot")
        ).agg(
            F.min("event_ts").alias("first_at"),
            F.max("event_ts").alias("last_at"),
            F.count("*").alias("event_count"),
            *sum_columns("duration_ms"),
        )
        self.activity.merge(intervals, batch)
        with cached(self._changed_since(rows)) as cutoffs:
            affected_activity = _filter_ending_since(
                self.activity.scan(self.activity.parts()), "last_at", cutoffs
            )
            self.sessions.merge(
                _summarize_sessions(self._merge_activity(affected_activity)), batch
            )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _changed_since(self, events: DataFrame) -> DataFrame:
        """Return, per user, the start of the earliest session that the events can extend, merge or create."""
        cutoffs = events.groupBy("user_id").agg(
            shifted(F.min("event_ts"), -self.gap).alias("since")
        )
        if not (parts := self.sessions.parts()):
            return cutoffs
        affected_sessions = _filter_ending_since(
            self.sessions.scan(parts), "session_end", cutoffs
        )
        start_times = cutoffs.unionByName(
            affected_sessions.select("user_id", F.col("session_start").alias("since"))
        )
        return start_times.groupBy("user_id").agg(F.min("since").alias("since"))

    def _merge_activity(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals, "user_id", self.gap + MICROSECOND, _TOTAL_COLUMNS
        )


def _filter_ending_since(df: DataFrame, end_col: str, cutoffs: DataFrame) -> DataFrame:
    """Return the rows that end at or after their user's `since` cutoff.

    Predicate pushdown skips older files, except for the pages of the few users with the earliest cutoffs.
    """
    since = F.unix_micros("since").alias("since")
    outliers = (
        cutoffs.select("user_id", since)
        .orderBy("since")
        .limit(MAX_LOOKBACK_OUTLIERS)
        .collect()
    )
    outlier_cutoff, default_cutoff = (
        F.timestamp_micros(F.lit(outliers[index].since)) for index in (0, -1)
    )
    is_outlier = F.col("user_id").isin([user.user_id for user in outliers])
    recent = df.filter(
        (F.col(end_col) >= default_cutoff)
        | (is_outlier & (F.col(end_col) >= outlier_cutoff))
    )
    return (
        lookup_join(recent, cutoffs, "user_id")
        .filter(F.col(end_col) >= F.col("since"))
        .drop("since")
    )


def _summarize_sessions(activity: DataFrame) -> DataFrame:
    bounds = F.col("first_at").alias("session_start"), F.col("last_at").alias(
        "session_end"
    )
    return activity.groupBy("user_id", *bounds).agg(
        *sum_columns("event_count"),
        F.count("*").alias("contents"),
        engagement_seconds(F.sum("duration_ms")).alias("engagement_seconds"),
    )


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions contained in another session of the same user. Sessions only grow, so these are stale versions."""
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", F.desc("session_end"), F.desc("event_count")
    )
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = F.coalesce(F.col("session_end") <= max_previous_end, F.lit(False))
    return sessions.withColumn("absorbed", is_superseded).filter(~F.col("absorbed"))
