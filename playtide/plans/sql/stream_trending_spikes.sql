WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start, content_id, count(*) AS event_count
    FROM source_events GROUP BY ALL
)
SELECT c.*, coalesce(p.event_count, 0) AS previous_count
FROM counts c LEFT JOIN counts p
    ON p.content_id = c.content_id AND p.window_start = c.window_start - INTERVAL 10 MINUTE
WHERE c.event_count >= 10 AND c.event_count >= 3 * coalesce(p.event_count, 0)
