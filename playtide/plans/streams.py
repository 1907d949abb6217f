"""Pipelines that replay an archive through a stateful streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from playtide.runtime import create_work_folder
from playtide.sources.dataset import Dataset
from playtide.streaming.buckets import ExpiringBuckets, LateEventSplit, MinuteCounts
from playtide.streaming.dedup import ExpiringDedup
from playtide.streaming.mirror import CorrectedTotals, SourceMirror
from playtide.streaming.runner import ViewJob
from playtide.streaming.sessions import UserSessions
from playtide.streaming.totals import ContentState, DailyRollup
from playtide.streaming.windows import SlidingTopContent, TrendingSpikes, WindowAudience


def stream_dedup_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID, suppressing duplicates for 24 hours after each accepted event."""
    return _replay_messages(Dataset(spark, data_dir), ExpiringDedup)


def stream_content_running_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each content item's lifetime event count and its latest events by event time and by arrival."""
    dataset = Dataset(spark, data_dir)
    return _replay_messages(dataset, ContentState, catalog=dataset.catalog)


def stream_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per content item and event-time minute, including late events."""
    return _replay_messages(Dataset(spark, data_dir), MinuteCounts)


def stream_expiring_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every generation of each minute bucket, using a 15-minute TTL that resets on each write."""
    return _replay_messages(Dataset(spark, data_dir), ExpiringBuckets)


def stream_late_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each one-minute window, count the on-time events and the late events routed to the side table."""
    return _replay_messages(Dataset(spark, data_dir), LateEventSplit)


def stream_sliding_top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top content over a ten-minute window that slides every minute."""
    return _replay_messages(Dataset(spark, data_dir), SlidingTopContent)


def stream_approx_window_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users over a ten-minute window that slides every minute."""
    return _replay_messages(Dataset(spark, data_dir), WindowAudience)


def stream_daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily totals by content type and event type, attributing late events to their event date."""
    dataset = Dataset(spark, data_dir)
    return _replay_messages(dataset, DailyRollup, catalog=dataset.catalog)


def stream_mirror_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source table by applying CDC snapshot reads, inserts, updates and deletes."""
    return _replay_messages(Dataset(spark, data_dir), SourceMirror)


def stream_corrected_content_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-content totals adjusted for updates and deletes, alongside the insert-only count."""
    return _replay_messages(Dataset(spark, data_dir), CorrectedTotals)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, closing a session after more than 30 minutes of inactivity."""
    return _replay_events(Dataset(spark, data_dir), UserSessions)


def stream_trending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute windows in which a content item's event count reached ten and at least tripled."""
    return _replay_events(Dataset(spark, data_dir), TrendingSpikes)


def _replay_messages(dataset: Dataset, job_cls: type[ViewJob], **options) -> DataFrame:
    """Replay the topic in arrival order."""
    return _run_replay(dataset.messages(), "arrived_at", job_cls, options)


def _replay_events(dataset: Dataset, job_cls: type[ViewJob], **options) -> DataFrame:
    """Replay the source table in insertion order, so event times arrive out of order."""
    return _run_replay(dataset.events(), "event_id", job_cls, options)


def _run_replay(
    archive: DataFrame, order_col: str, job_cls: type[ViewJob], options: dict
) -> DataFrame:
    folder = create_work_folder(archive.sparkSession, job_cls.__name__)
    job = job_cls(folder, **options)
    job.replay(archive, order_col, folder)
    return job.result()
