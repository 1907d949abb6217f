SELECT event_id, content_id, content_type IS NOT NULL AS repaired, content_type, length_seconds,
       duration_ms / 1000 AS engagement_seconds,
       round(duration_ms / (10 * nullif(length_seconds, 0)::BIGINT))::BIGINT / 100 AS engagement_pct
FROM (SELECT * FROM source_events ANTI JOIN content_catalog USING (content_id))
LEFT JOIN loaded_titles USING (content_id)
