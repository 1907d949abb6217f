WITH plays AS (SELECT * FROM source_events WHERE event_type = 'play' AND duration_ms > 0),
steps AS (
    SELECT content_id, event_ts AS moment, 1 AS step FROM plays
    UNION ALL
    SELECT content_id, event_ts + to_microseconds(duration_ms::BIGINT * 1000), -1 FROM plays
)
SELECT content_id, count(*) // 2 AS plays, max(running)::BIGINT AS peak_plays,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY content_id ORDER BY moment) AS running FROM steps)
GROUP BY content_id
