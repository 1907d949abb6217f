SELECT content_id, event_ts::DATE AS event_date, content_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users, sum(duration_ms) / 1000 AS engagement_seconds,
       count(engagement_pct) AS rated_events, avg(round(engagement_pct * 100)) / 100 AS mean_engagement_pct
FROM enriched_history
GROUP BY ALL
