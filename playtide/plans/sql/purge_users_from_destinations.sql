WITH scripts AS (
    SELECT DISTINCT user_id FROM source_events WHERE event_type = 'play'
    QUALIFY event_ts < lag(event_ts, 20) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 60 SECOND
),
contents AS (
    SELECT content_id, count(scripts.user_id) AS removed_events, count(*) FILTER (scripts.user_id IS NULL) AS table_rows,
           count(DISTINCT date_trunc('minute', event_ts)) FILTER (scripts.user_id IS NULL) AS buckets,
           max(event_id) FILTER (scripts.user_id IS NULL) AS latest_event_id
    FROM source_events LEFT JOIN scripts ON source_events.user_id = scripts.user_id
    GROUP BY content_id
)
SELECT content_id, coalesce(removed_events, 0) AS removed_events, coalesce(table_rows, 0) AS table_rows,
       coalesce(table_rows, 0) + coalesce(carried_count, 0) AS counter, coalesce(buckets, 0) AS buckets, latest_event_id
FROM contents FULL JOIN content_counters USING (content_id)
