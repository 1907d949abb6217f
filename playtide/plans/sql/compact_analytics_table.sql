SELECT i.event_ts::DATE AS event_date, count(*) AS rows_before, count(f.event_id) AS rows_after,
       sum(f.duration_ms) / 1000 AS engagement_seconds
FROM inserts i LEFT JOIN first_copies f USING (arrival)
GROUP BY event_date
