"""Data quality audits of the topic and the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.plans import EXPORTED_AT
from playtide.reports.leaderboards import compare_live_leaderboard
from playtide.reports.source import daily_faults, find_mismatches
from playtide.reports.topic import (
    event_versions,
    hourly_arrival_lag,
    hourly_message_counts,
    profile_row_fields,
)
from playtide.runtime import collect_scalars, repartition_if_small
from playtide.sources.dataset import Dataset


def message_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's new, duplicate, filtered and malformed messages per hour."""
    return hourly_message_counts(Dataset(spark, data_dir).decoded_messages())


def arrival_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag from event time to topic arrival against the five-second target."""
    return hourly_arrival_lag(
        Dataset(spark, data_dir).streamed_events(values=("event_ts",))
    )


def envelope_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the message fields to detect schema drift, including fields the decoder ignores."""
    return profile_row_fields(repartition_if_small(Dataset(spark, data_dir).messages()))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's version history, showing when and how rows were corrected."""
    return event_versions(Dataset(spark, data_dir).decoded_messages())


def source_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the source rows with quality issues that make engagement metrics null or misleading."""
    dataset = Dataset(spark, data_dir)
    return daily_faults(dataset.events(), dataset.catalog())


def reconcile_source_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are missing or stale in the stream, or still present after deletion from the source."""
    dataset = Dataset(spark, data_dir)
    return find_mismatches(dataset.events(), dataset.streamed_events())


def audit_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live leaderboard's per-minute drift from the source due to late, missing and corrected events."""
    dataset = Dataset(spark, data_dir)
    first_arrival, last_arrival = collect_scalars(
        dataset.messages(), F.min("arrived_at"), F.max("arrived_at")
    )
    source_events = dataset.events() if first_arrival else dataset.events().limit(0)
    streamed_events = dataset.streamed_events(values=("content_id", "event_ts"))
    return compare_live_leaderboard(
        streamed_events,
        source_events,
        first_arrival or EXPORTED_AT,
        last_arrival or EXPORTED_AT,
    )
