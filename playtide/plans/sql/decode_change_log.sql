SELECT topic_partition, topic_offset, arrived_at, op, lsn,
       event_id, content_id, user_id, event_type, event_ts, duration_ms, device
FROM changes
