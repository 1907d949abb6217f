"""Shared schema definitions for the input tables and the datasets passed between jobs."""

SOURCE_EVENTS_SCHEMA = (
    "id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, "
    "duration_ms int, device string, raw_payload string"
)
MESSAGES_SCHEMA = "topic_offset bigint, topic_partition int, arrived_at timestamp, msg_key binary, msg_value binary"
CATALOG_SCHEMA = "content_id bigint, content_type string, length_seconds int"
CONTENT_LOADS_SCHEMA = f"line_id bigint, {CATALOG_SCHEMA}, loaded_at timestamp"
SEEN_MARKERS_SCHEMA = "event_id bigint, claimed_at timestamp"
DELIVERY_ATTEMPTS_SCHEMA = (
    "attempt_id bigint, event_id bigint, attempted_at timestamp, http_status int, "
    "response_body string, latency_ms int"
)
CARRIED_COUNTERS_SCHEMA = "content_id bigint, carried_count bigint"
LEADERBOARD_SCORES_SCHEMA = "content_id bigint, score bigint, updated_at timestamp"
LATEST_LOOKUPS_SCHEMA = "request_id bigint, content_id bigint, requested_at timestamp"

EVENT_SCHEMA = (
    "event_id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, "
    "duration_ms int, device string"
)
ENRICHED_SCHEMA = f"{EVENT_SCHEMA}, content_type string, length_seconds int, engagement_seconds double, engagement_pct double"
MINUTE_BUCKETS_SCHEMA = "bucket_start timestamp, content_id bigint, event_count bigint"

# A message's arrival time and position in the topic. Sorting by these columns gives arrival order.
ARRIVAL_SCHEMA = "arrived_at timestamp, topic_partition int, topic_offset bigint"


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return tuple(column.split()[0] for column in schema.split(","))


EVENT_COLUMNS = column_names(EVENT_SCHEMA)
EVENT_VALUE_COLUMNS = EVENT_COLUMNS[1:]
ENRICHED_COLUMNS = column_names(ENRICHED_SCHEMA)
ARRIVAL_ORDER = column_names(ARRIVAL_SCHEMA)
