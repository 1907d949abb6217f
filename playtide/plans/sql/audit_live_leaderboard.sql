WITH readings AS (
    -- Each bucket at the last microsecond of each minute whose window holds it, with the writes until then.
    SELECT * FROM (SELECT *, bucket_start + to_minutes(unnest(range(10))) AS minute_start FROM bucket_writes)
    WHERE arrived_at < minute_start + INTERVAL 1 MINUTE
    WINDOW reading AS (PARTITION BY bucket_start, minute_start)
    QUALIFY life = max(life) OVER reading
        AND max(arrived_at) OVER reading + INTERVAL 900 SECOND >= minute_start + INTERVAL 1 MINUTE
),
boards AS (
    SELECT live, minute_start, content_id,
           row_number() OVER (PARTITION BY live, minute_start ORDER BY count(*) DESC, content_id::VARCHAR DESC) AS place
    FROM (
        SELECT true AS live, minute_start, content_id FROM readings
        UNION ALL
        SELECT false, date_trunc('minute', event_ts) + to_minutes(unnest(range(10))), content_id FROM source_events
    )
    WHERE minute_start BETWEEN (SELECT date_trunc('minute', min(arrived_at)) FROM messages)
                           AND (SELECT max(arrived_at) FROM messages)
    GROUP BY live, minute_start, content_id
    QUALIFY place <= 11
)
SELECT minute_start, count(l.place)::INTEGER AS live_members, count(s.place)::INTEGER AS source_members,
       count(l.place + s.place)::INTEGER AS shared_members, (count(*) FILTER (l.place = s.place))::INTEGER AS same_places,
       max(content_id) FILTER (l.place = 1) AS live_leader, max(content_id) FILTER (s.place = 1) AS source_leader
FROM (SELECT * FROM boards WHERE live) l FULL JOIN (SELECT * FROM boards WHERE NOT live) s USING (minute_start, content_id)
GROUP BY minute_start
