SELECT event_id, content_id, user_id, event_type, event_ts, duration_ms, device,
       content_type, length_seconds, engagement_seconds, engagement_pct, 'stream' AS writer
FROM first_copies
UNION ALL
SELECT *, 'backfill' FROM enriched_history ANTI JOIN first_copies USING (event_id)
