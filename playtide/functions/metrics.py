"""Engagement metrics derived from `duration_ms` and `length_seconds`, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions.arithmetic import truncating_div
from playtide.functions.reuse import built_once


def engagement_seconds(duration_ms: Column) -> Column:
    """Convert a duration or sum of durations from milliseconds to seconds, without rounding."""
    return duration_ms / 1000.0


@built_once
def engagement_hundredths() -> Column:
    """Return the fraction of content watched in integer hundredths, rounding half away from zero.

    Integer arithmetic keeps ties such as 15 s of 120 s exact. Returns null if the duration is null
    or the length is null or zero.
    """
    duration = F.col("duration_ms").cast("bigint")
    length = F.col("length_seconds").cast("bigint")
    magnitude = truncating_div(
        F.abs(duration) + 5 * F.abs(length), F.nullif(10 * F.abs(length), F.lit(0))
    )
    return magnitude * F.when((duration < 0) == (length < 0), 1).otherwise(-1)


@built_once
def engagement_pct() -> Column:
    """Return the fraction watched to two decimal places. It is not scaled by 100 or capped, and may be negative."""
    return engagement_hundredths() / 100.0


def is_play() -> Column:
    """Check for a play event. Event types are free text and compared exactly, so "Play" and " play" don't match."""
    return F.col("event_type") == "play"


def is_finish() -> Column:
    return F.col("event_type") == "finish"
