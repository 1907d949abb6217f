SELECT event_id, content_id, user_id, event_type, event_ts, duration_ms, device, arrived_at, copies, conflicting
FROM first_copies JOIN (
    SELECT event_id, count(*) AS copies,
           count(DISTINCT (content_id, user_id, event_type, event_ts, duration_ms, device)) > 1 AS conflicting
    FROM inserts GROUP BY event_id
) USING (event_id)
