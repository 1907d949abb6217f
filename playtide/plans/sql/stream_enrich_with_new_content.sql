SELECT * EXCLUDE (duration_ms),
       round(duration_ms / (10 * nullif(length_seconds, 0)::BIGINT))::BIGINT / 100 AS engagement_pct
FROM (
    SELECT topic_partition, topic_offset, event_id, i.content_id,
           CASE WHEN i.content_type IS NOT NULL THEN 'catalog' WHEN l.content_id IS NOT NULL THEN 'load'
                ELSE 'none' END AS origin,
           coalesce(i.content_type, l.content_type) AS content_type,
           coalesce(i.length_seconds, l.length_seconds) AS length_seconds, engagement_seconds, duration_ms
    FROM inserts i LEFT JOIN loaded_titles l ON l.content_id = i.content_id AND l.loaded_at <= i.arrived_at
)
