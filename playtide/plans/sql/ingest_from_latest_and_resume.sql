SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (arrived_at < TIMESTAMP '2026-01-07') AS messages_before_stop,
       count(*) FILTER (arrived_at >= TIMESTAMP '2026-01-07') AS messages_after_restart,
       count(*) FILTER (reason IS NULL AND op = 'c') AS rows_written
FROM judged_messages
WHERE arrived_at >= TIMESTAMP '2026-01-04'
GROUP BY topic_partition
