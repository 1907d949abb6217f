WITH latest AS (
    SELECT * FROM accepted_copies
    QUALIFY arrival = max(arrival) OVER (PARTITION BY content_id) AND arrived_at > TIMESTAMP '2026-01-09 08:30:20'
)
SELECT content_id, table_rows, coalesce(accepted, 0) AS counter, coalesce(accepted, 0) AS posted_events,
       event_id AS latest_event_id, engagement_pct AS latest_engagement_pct
FROM (SELECT content_id, count(*) AS table_rows FROM inserts GROUP BY content_id)
LEFT JOIN (SELECT content_id, count(*) AS accepted FROM accepted_copies GROUP BY content_id) USING (content_id)
LEFT JOIN latest USING (content_id)
