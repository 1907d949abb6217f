"""Approximate metrics from bounded-size sketches, for cases where exact results would need a full shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import utc_date, week_start
from playtide.operators.enrich import with_content
from playtide.operators.sketches import user_sketch

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# This many counters keep the count error for a frequent content item below 0.1% of the day's events.
TRACKED_CONTENTS = 4096

REACH_SUMMARY_SCHEMA = (
    "content_id bigint, event_date date, event_count bigint, users binary"
)


def daily_reach_summaries(events: DataFrame) -> DataFrame:
    """Build a mergeable sketch of distinct users for each content item and day."""
    grouped = events.groupBy("content_id", utc_date("event_ts").alias("event_date"))
    return grouped.agg(F.count("*").alias("event_count"), user_sketch().alias("users"))


def weekly_reach(summaries: DataFrame) -> DataFrame:
    """Estimate weekly distinct users per content item by merging the daily sketches."""
    return summaries.groupBy(
        "content_id", week_start("event_date").alias("week_start")
    ).agg(
        *sum_columns("event_count"),
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def duration_quantiles(
    events: DataFrame, catalog: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate watch duration percentiles per content type and event type."""
    quantiles = F.percentile_approx(
        "duration_ms", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    durations = events.filter(F.col("duration_ms").isNotNull()).select(
        "content_id", "event_type", "duration_ms"
    )
    return (
        with_content(durations, catalog)
        .groupBy("content_type", "event_type")
        .agg(
            F.count("*").alias("timed_events"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("levels"),
        )
        .select("*", F.explode("levels").alias("percent_level", "approx_duration_ms"))
        .select(
            "content_type",
            "event_type",
            "percent_level",
            "timed_events",
            "approx_duration_ms",
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the content items whose estimated daily count is at least `min_share` of that day's events.

    The default includes every item with a share of at least 1% and excludes every item below 0.5%.
    """
    top_k = F.expr(
        f"approx_top_k(content_id, {math.ceil(2 / min_share)}, {TRACKED_CONTENTS})"
    )
    return (
        events.groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count("*").alias("day_events"), top_k.alias("frequent"))
        .select(
            "event_date",
            "day_events",
            F.inline("frequent").alias("content_id", "approx_events"),
        )
        .filter(F.col("approx_events") >= min_share * F.col("day_events"))
        .select("event_date", "content_id", "day_events", "approx_events")
    )
