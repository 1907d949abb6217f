SELECT grouping(content_type, event_type, device)::INTEGER AS rolled_up, content_type, event_type, device,
       count(*) AS event_count, count(DISTINCT user_id) AS users, sum(duration_ms) / 1000 AS engagement_seconds
FROM enriched_history
GROUP BY CUBE (content_type, event_type, device)
HAVING count(*) > 0
