"""Event deduplication.

Duplicates are always reduced by partial aggregation before the shuffle, so each task emits one row
for an ID even if it was redelivered millions of times.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import is_within_ttl, shifted
from playtide.operators.joins import lookup_join, hint_shuffle_unless_small
from playtide.runtime import materialize, materialize_with_metric, collect_scalars
from playtide.schemas import ARRIVAL_ORDER, EVENT_VALUE_COLUMNS


def earliest_copy(events: DataFrame, ahead_of_arrival: tuple[str, ...] = ()) -> Column:
    """Return an aggregate that selects the first row as a struct, ordered by `ahead_of_arrival`, then arrival."""
    sort_columns = (*ahead_of_arrival, *ARRIVAL_ORDER)
    return F.min(
        F.struct(
            *sort_columns,
            *(name for name in events.columns if name not in sort_columns),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the first row for each event ID in arrival order."""
    first_records = events.groupBy("event_id").agg(earliest_copy(events).alias("first"))
    return first_records.select(*(f"first.{name}" for name in events.columns))


def summarize_duplicates(events: DataFrame) -> DataFrame:
    """Return each event ID's first record, its delivery count and whether its duplicates have conflicting values."""
    values = F.struct(*EVENT_VALUE_COLUMNS)
    summary = events.groupBy("event_id").agg(
        earliest_copy(events).alias("first"),
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    first_record_columns = (
        f"first.{name}" for name in (*EVENT_VALUE_COLUMNS, "arrived_at")
    )
    return summary.select("event_id", *first_record_columns, "copies", "conflicting")


def get_unexpired_markers(
    markers: DataFrame, as_of: datetime, ttl: timedelta
) -> DataFrame:
    """Return the latest unexpired deduplication marker for each event ID."""
    unexpired = markers.filter(is_within_ttl("claimed_at", ttl, as_of))
    return unexpired.groupBy("event_id").agg(F.max("claimed_at").alias("claimed_at"))


def unseen(events: DataFrame, markers: DataFrame, ttl: timedelta | None) -> DataFrame:
    """Return events that have no unexpired deduplication marker at their `arrived_at`.

    Event IDs must be distinct. If `ttl` is None, markers never expire.
    """
    if ttl is None:
        return events.join(
            hint_shuffle_unless_small(markers.select("event_id").distinct()),
            "event_id",
            "left_anti",
        )
    return _drop_suppressed_rows(
        events.join(
            hint_shuffle_unless_small(_get_marker_expirations(markers, ttl)),
            "event_id",
            "left",
        )
    )


def accepted_copies(
    events: DataFrame, markers: DataFrame, ttl: timedelta | None
) -> DataFrame:
    """Deduplicate events, with each marker and each accepted event suppressing its ID for `ttl`."""
    if ttl is None:
        return unseen(deduplicate_events(events), markers, None)
    candidates = _drop_suppressed_rows(
        lookup_join(events, _get_marker_expirations(markers, ttl), "event_id")
    )
    # An ID can only be accepted twice in a catch-up batch that spans at least one TTL.
    (spans_ttl,) = collect_scalars(
        events, F.max("arrived_at") >= shifted(F.min("arrived_at"), ttl)
    )
    return (
        _deduplicate_within_ttl(candidates, ttl)
        if spans_ttl
        else deduplicate_events(candidates)
    )


def _get_marker_expirations(markers: DataFrame, ttl: timedelta) -> DataFrame:
    return markers.groupBy("event_id").agg(
        shifted(F.max("claimed_at"), ttl).alias("free_at")
    )


def _drop_suppressed_rows(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("free_at").isNull() | (F.col("arrived_at") >= F.col("free_at"))
    ).drop("free_at")


def _deduplicate_within_ttl(events: DataFrame, ttl: timedelta) -> DataFrame:
    """Keep each ID's first record, then the first to arrive at least `ttl` later, and so on.

    Each accepted record depends on the previous one, so the algorithm is iterative. Each pass accepts
    one record per ID and carries forward the records that arrived after its TTL expired. There is at most
    one pass per TTL interval in the input, and no pass collects all of an ID's duplicates in one partition.
    """
    accepted, remaining = [], events
    while True:
        expires_at = shifted(F.min("arrived_at"), ttl)
        first_records = remaining.groupBy("event_id").agg(
            earliest_copy(events).alias("first"),
            F.when(F.max("arrived_at") >= expires_at, expires_at).alias("free_at"),
        )
        first_records, pending_count = materialize_with_metric(
            first_records, F.count("free_at")
        )
        accepted.append(first_records.select("first.*"))
        if not pending_count:
            return reduce(DataFrame.unionByName, accepted).select(*events.columns)
        pending_ids = first_records.filter(F.col("free_at").isNotNull()).select(
            "event_id", "free_at"
        )
        after_expiry = lookup_join(remaining, pending_ids, "event_id").filter(
            F.col("arrived_at") >= F.col("free_at")
        )
        remaining = materialize(after_expiry.drop("free_at"))
