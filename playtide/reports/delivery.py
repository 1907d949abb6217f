"""Delivery status and health reports for the external receiver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import HOUR, period_start
from playtide.operators.deliveries import (
    BAD_STATUS,
    ERROR_BODY,
    SUCCESS,
    TIMEOUT,
    with_verdict,
)
from playtide.operators.quantiles import exact_percentiles
from playtide.runtime import materialize

SLOW_CALL_MS = 2000


def unacknowledged_events(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return events with no successful delivery, along with their attempt count and last failure reason."""
    attempt_summary = (
        _deduplicate_attempts(attempts)
        .groupBy("event_id")
        .agg(
            F.bool_or(F.col("verdict") == SUCCESS).alias("delivered"),
            F.count("*").alias("attempts"),
            F.max(F.struct("attempted_at", "attempt_id", "verdict")).alias("last"),
        )
    )
    pending = events.join(attempt_summary, "event_id", "left").filter(
        ~F.coalesce("delivered", F.lit(False))
    )
    return pending.select(
        "event_id",
        "arrived_at",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("last.attempted_at").alias("last_attempt_at"),
        F.coalesce("last.verdict", F.lit("never_sent")).alias("last_failure"),
    )


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Aggregate receiver failures, latency and duplicate deliveries by hour."""
    calls = materialize(
        _deduplicate_attempts(attempts).withColumn(
            "hour_start", period_start("attempted_at", HOUR)
        )
    )
    outcome = F.col("verdict")
    counts = calls.groupBy("hour_start").agg(
        F.count("*").alias("attempts"),
        F.count_if(outcome == SUCCESS).alias("successes"),
        F.count_if(outcome == ERROR_BODY).alias("error_bodies"),
        F.count_if(outcome == TIMEOUT).alias("timeouts"),
        F.count_if(outcome == BAD_STATUS).alias("bad_statuses"),
        F.count_if(F.col("latency_ms") >= SLOW_CALL_MS).alias("slow_calls"),
    )
    # Every success after an event's first is a duplicate delivery.
    first_successes = (
        calls.filter(outcome == SUCCESS)
        .groupBy("event_id")
        .agg(F.min("hour_start").alias("hour_start"))
    )
    first_success_counts = first_successes.groupBy("hour_start").agg(
        F.count("*").alias("firsts")
    )
    duplicate_count = (F.col("successes") - F.coalesce("firsts", F.lit(0))).alias(
        "double_deliveries"
    )
    return (
        counts.join(first_success_counts, "hour_start", "left")
        .join(
            exact_percentiles(
                calls, "hour_start", "latency_ms", {"p95_latency_ms": 95}
            ),
            "hour_start",
            "left",
        )
        .select(*counts.columns[:-1], duplicate_count, "slow_calls", "p95_latency_ms")
    )


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Return one row per attempt, dropping response bodies before the deduplication shuffle."""
    return with_verdict(attempts).drop("http_status", "response_body").distinct()
