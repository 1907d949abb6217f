SELECT event_ts::DATE AS event_date, count(*) AS event_count, count(*) - count(content_type) AS unknown_content,
       count(content_type) FILTER (coalesce(length_seconds, 0) <= 0) AS unusable_length,
       count(*) - count(duration_ms) AS null_duration, count(*) FILTER (duration_ms < 0) AS negative_duration,
       count(*) FILTER (length_seconds > 0 AND duration_ms > 1000 * length_seconds::BIGINT) AS overlong,
       count(*) FILTER (coalesce(device, '') = '') AS no_device, count(*) FILTER (turn > 1) AS double_submissions
FROM (
    SELECT *, row_number() OVER (PARTITION BY content_id, user_id, event_type, event_ts ORDER BY event_id) AS turn
    FROM enriched_history
)
GROUP BY event_date
