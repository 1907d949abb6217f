SELECT event_id, content_id, user_id, event_type, event_ts, duration_ms, device,
       content_type, length_seconds, engagement_seconds, engagement_pct
FROM inserts
