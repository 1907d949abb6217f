SELECT event_ts::DATE AS event_date, content_type, event_type, count(*) AS event_count,
       count(duration_ms) AS timed_events, sum(duration_ms) / 1000 AS engagement_seconds
FROM first_copies
GROUP BY ALL
