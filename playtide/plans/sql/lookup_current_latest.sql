SELECT event_id, content_id, user_id, event_type, event_ts, duration_ms, device,
       content_type, length_seconds, engagement_seconds, engagement_pct
FROM first_copies SEMI JOIN latest_lookups USING (content_id)
QUALIFY arrival = max(arrival) OVER (PARTITION BY content_id) AND arrived_at > TIMESTAMP '2026-01-09 08:30:20'
