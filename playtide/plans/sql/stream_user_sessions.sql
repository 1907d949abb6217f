WITH gaps AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM source_events
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(DISTINCT content_id) AS contents, sum(duration_ms) / 1000 AS engagement_seconds
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS number FROM gaps)
GROUP BY user_id, number
