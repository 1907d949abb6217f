WITH affected AS (
    SELECT date_trunc('minute', s.event_ts) AS minute_start, count(*) - count(f.event_id) AS missing,
           count(*) AS total, minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS run
    FROM source_events s LEFT JOIN first_copies f USING (event_id)
    GROUP BY minute_start HAVING missing > 0
)
SELECT min(minute_start) AS range_start, max(minute_start) + INTERVAL 1 MINUTE AS range_end,
       sum(missing)::BIGINT AS missing_events, sum(total)::BIGINT AS source_events
FROM affected GROUP BY run
