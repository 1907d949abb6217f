WITH starts AS (
    SELECT content_id, user_id, min(event_ts) AS started_at, max(event_ts) AS last_played_at
    FROM source_events WHERE event_type = 'play' GROUP BY ALL
),
viewers AS (
    SELECT s.*, min(e.event_ts) AS finished_at
    FROM starts s LEFT JOIN source_events e
        ON e.content_id = s.content_id AND e.user_id = s.user_id AND event_type = 'finish' AND event_ts >= started_at
    GROUP BY ALL
)
SELECT content_id, count(*) AS starters, count(finished_at) AS finishers,
       count(*) FILTER (last_played_at > finished_at) AS replayers, finishers / starters AS finish_rate,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds_to_finish
FROM viewers
GROUP BY content_id
