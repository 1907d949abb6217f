-- The terms that all specifications share. Times are UTC and carry no zone.
WITH source_events AS (
    SELECT id AS event_id, content_id, user_id, event_type, make_timestamp(epoch_us(event_ts)) AS event_ts,
           duration_ms, device
    FROM engagement_events
),
markers AS (SELECT event_id, make_timestamp(epoch_us(claimed_at)) AS claimed_at FROM seen_markers),
live_markers AS (SELECT * FROM markers WHERE claimed_at > TIMESTAMP '2026-01-08 09:30:20'),
loaded_titles AS (
    SELECT content_id, content_type, length_seconds, make_timestamp(epoch_us(loaded_at)) AS loaded_at
    FROM content_loads ANTI JOIN content_catalog USING (content_id)
    WHERE content_id IS NOT NULL AND content_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY loaded_at, line_id) = 1
),
attempts AS (
    SELECT DISTINCT attempt_id, event_id, make_timestamp(epoch_us(attempted_at)) AS attempted_at, latency_ms,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status <> 200 THEN 'bad_status'
                WHEN json_extract_string(if(json_valid(response_body), response_body, NULL), '$.status') = 'ok'
                    THEN 'success'
                ELSE 'error_body' END AS verdict
    FROM delivery_attempts
),
messages AS (
    SELECT topic_partition, topic_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           octet_length(msg_value) AS value_bytes,
           if(json_valid(try(decode(msg_value))), try(decode(msg_value)), NULL) AS doc,
           row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS arrival
    FROM change_messages
),
message_members AS (
    SELECT *, json_extract_string(doc, '$.op') AS op,
           list_transform(
               json_extract(doc, ['$.before.id', '$.after.id', '$.after.content_id', '$.after.user_id',
                                  '$.after.duration_ms', '$.source.lsn']),
               lambda v: if(regexp_full_match(v::VARCHAR, '-?\d+'), try_cast(v::VARCHAR AS BIGINT), NULL)
           ) AS integers,
           json_extract_string(doc, ['$.after.event_type', '$.after.event_ts', '$.after.device']) AS texts
    FROM messages
),
typed_messages AS (
    SELECT * EXCLUDE (integers, texts), integers[6] AS lsn, integers[if(op = 'd', 1, 2)] AS event_id,
           if(op = 'd', NULL, integers[3]) AS content_id, if(op = 'd', NULL, integers[4]) AS user_id,
           if(op = 'd', NULL, texts[1]) AS event_type,
           if(op <> 'd' AND regexp_full_match(
                  texts[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
              make_timestamp(epoch_us(try_cast(texts[2] AS TIMESTAMPTZ))), NULL) AS event_ts,
           if(op = 'd', NULL, try_cast(integers[5] AS INTEGER)) AS duration_ms, if(op = 'd', NULL, texts[3]) AS device
    FROM message_members
),
judged_messages AS (
    SELECT *,
           CASE WHEN event_id IS NULL THEN 'id' WHEN op = 'd' THEN NULL WHEN content_id IS NULL THEN 'content_id'
                WHEN user_id IS NULL THEN 'user_id' WHEN event_type IS NULL THEN 'event_type' END AS bad_field,
           CASE WHEN coalesce(value_bytes, 0) = 0 THEN 'no_value'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                WHEN json_type(doc, if(op = 'd', '$.before', '$.after')) IS DISTINCT FROM 'OBJECT' THEN 'no_row'
                WHEN bad_field IS NOT NULL THEN 'bad_field'
                WHEN op <> 'd' AND event_ts IS NULL THEN 'bad_time' END AS reason
    FROM typed_messages
),
changes AS (SELECT * EXCLUDE (doc) FROM judged_messages WHERE reason IS NULL),
inserts AS (
    SELECT *, duration_ms / 1000 AS engagement_seconds,
           round(duration_ms / (10 * nullif(length_seconds, 0)::BIGINT))::BIGINT / 100 AS engagement_pct
    FROM changes LEFT JOIN content_catalog USING (content_id)
    WHERE op = 'c'
),
first_copies AS (SELECT * FROM inserts QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1),
accepted_copies AS (
    WITH RECURSIVE accepted AS (
        SELECT event_id, arrival, arrived_at, 1 AS acceptance FROM first_copies
        UNION ALL
        SELECT i.event_id, min(i.arrival), min(i.arrived_at), a.acceptance + 1
        FROM accepted a JOIN inserts i ON i.event_id = a.event_id AND i.arrived_at >= a.arrived_at + INTERVAL 24 HOUR
        GROUP BY i.event_id, a.acceptance
    )
    SELECT inserts.*, acceptance FROM inserts JOIN accepted USING (arrival)
),
current_versions AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY coalesce(lsn, 0) DESC, arrival DESC) = 1 AND op <> 'd'
),
bucket_writes AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY bucket_start ORDER BY arrival))::INTEGER AS life
    FROM (
        SELECT date_trunc('minute', event_ts) AS bucket_start, content_id, arrived_at, arrival,
               coalesce(arrived_at >= lag(arrived_at) OVER bucket + INTERVAL 900 SECOND, true) AS opens
        FROM first_copies
        WINDOW bucket AS (PARTITION BY date_trunc('minute', event_ts) ORDER BY arrival)
    )
),
live_buckets AS (
    SELECT bucket_start, content_id, count(*) AS event_count,
           max(max(arrived_at)) OVER (PARTITION BY bucket_start) + INTERVAL 900 SECOND AS expires_at
    FROM bucket_writes
    GROUP BY bucket_start, life, content_id
    QUALIFY life = max(life) OVER (PARTITION BY bucket_start) AND expires_at > TIMESTAMP '2026-01-09 09:30:20'
),
enriched_history AS (
    SELECT source_events.*, content_type, length_seconds, duration_ms / 1000 AS engagement_seconds,
           round(duration_ms / (10 * nullif(length_seconds, 0)::BIGINT))::BIGINT / 100 AS engagement_pct
    FROM source_events LEFT JOIN content_catalog USING (content_id)
),
recent_scores AS (
    SELECT content_id, count(*) AS score FROM source_events
    WHERE event_ts >= TIMESTAMP '2026-01-09 09:21:00' AND event_ts < TIMESTAMP '2026-01-09 09:31:00'
    GROUP BY content_id
),
transitions AS (
    SELECT from_content_id, content_id AS to_content_id, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_content_id) AS next_share
    FROM (
        SELECT *, lag(content_id) OVER plays AS from_content_id, lag(event_ts) OVER plays AS from_ts
        FROM source_events WHERE event_type = 'play'
        WINDOW plays AS (PARTITION BY user_id ORDER BY event_ts, event_id)
    )
    WHERE content_id <> from_content_id AND event_ts <= from_ts + INTERVAL 30 MINUTE
    GROUP BY from_content_id, content_id
),
audiences AS (
    SELECT content_id, user_id, count(*) OVER (PARTITION BY content_id) AS users
    FROM source_events GROUP BY content_id, user_id
),
audience_overlaps AS (
    SELECT a.content_id, b.content_id AS partner_id, count(*) AS shared_users, a.users + b.users - count(*) AS in_either
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.users, b.users
)
