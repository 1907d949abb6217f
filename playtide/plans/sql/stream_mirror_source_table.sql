SELECT event_id, content_id, user_id, event_type, event_ts, duration_ms, device, op AS last_op, coalesce(lsn, 0) AS lsn
FROM current_versions
