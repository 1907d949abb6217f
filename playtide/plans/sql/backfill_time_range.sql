SELECT * FROM enriched_history ANTI JOIN live_markers USING (event_id)
WHERE event_ts >= TIMESTAMP '2026-01-08 09:00:00' AND event_ts < TIMESTAMP '2026-01-08 10:00:00'
