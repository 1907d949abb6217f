SELECT event_id, max(claimed_at) AS claimed_at, max(claimed_at) + INTERVAL 24 HOUR AS expires_at,
       count(*) - 1 AS rows_dropped
FROM markers SEMI JOIN live_markers USING (event_id)
GROUP BY event_id
