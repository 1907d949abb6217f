SELECT user_id, count(*) AS event_count, count(DISTINCT content_id) AS contents,
       count(DISTINCT event_ts::DATE) AS active_days, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       sum(duration_ms) / 1000 AS engagement_seconds,
       first(content_id ORDER BY visits DESC, content_id) AS top_content_id,
       last(device ORDER BY event_ts, event_id) FILTER (device IS NOT NULL) AS last_device
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, content_id) AS visits FROM source_events)
GROUP BY user_id
