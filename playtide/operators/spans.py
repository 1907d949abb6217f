"""Gap-based sessionization of activity intervals, used for bucket lifetimes and user sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import period_index, shifted
from playtide.functions.reuse import built_once
from playtide.operators.joins import hint_shuffle_unless_small
from playtide.runtime import get_shuffle_partitions

SALTS_PER_TASK = 4


def merge_intervals(
    intervals: DataFrame, key: str, silence: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals into sessions wherever the gap between them is less than `silence`.

    An interval has the key, `content_id`, `first_at`, `last_at` and the columns in `sum_cols`; a single
    event is a zero-length interval. The result has the same columns, with one row per session and
    content item, and the timestamps cover the whole session. It can be merged again with new
    intervals in any order, so it can be used as streaming state.

    Intervals that start in the same time slot of length `silence` always share a session, so only one
    row per key, slot and salt (`lane`) is sorted, however many events the key has. Salting spreads the
    items of a hot slot, such as the current minute, across all tasks.
    """
    slot_keys = [key, "slot", "lane"]
    slot, salt, session_start, session_end = _build_interval_expressions(
        key, silence, SALTS_PER_TASK * get_shuffle_partitions(intervals.sparkSession)
    )
    salted = intervals.withColumns({"slot": slot, "lane": salt})
    slot_bounds = salted.groupBy(*slot_keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_bounds = slot_bounds.withColumn("first_at", session_start).withColumn(
        "last_at", session_end
    )
    sessionized = salted.drop("first_at", "last_at").join(
        hint_shuffle_unless_small(session_bounds), slot_keys
    )
    return sessionized.groupBy(key, "content_id", "first_at", "last_at").agg(
        *sum_columns(*sum_cols)
    )


@built_once
def _build_interval_expressions(
    key: str, silence: timedelta, lanes: int
) -> tuple[Column, Column, Column, Column]:
    """Build expressions for an interval's time slot and salt, and for each slot's session start and end."""
    window = Window.partitionBy(key).orderBy("first_at", "lane")
    prev_end = F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_session_start = F.when(
        prev_end.isNull() | (F.col("first_at") >= shifted(prev_end, silence)),
        F.col("first_at"),
    )
    return (
        period_index("first_at", silence),
        F.pmod(F.xxhash64("content_id"), F.lit(lanes)),
        F.max(new_session_start).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        F.max("last_at").over(Window.partitionBy(key, "first_at")),
    )
