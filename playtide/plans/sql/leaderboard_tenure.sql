WITH boards AS (
    SELECT window_end, content_id,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, content_id::VARCHAR DESC) AS place
    FROM (SELECT content_id, date_trunc('minute', event_ts) + to_minutes(unnest(range(1, 11))) AS window_end FROM source_events)
    GROUP BY window_end, content_id
    QUALIFY place <= 11
),
runs AS (
    SELECT *, window_end - to_minutes(row_number() OVER (PARTITION BY content_id ORDER BY window_end)) AS run FROM boards
)
SELECT content_id, count(*) AS minutes_on_board, count(*) FILTER (place = 1) AS minutes_first,
       min(place)::INTEGER AS best_place, min(window_end) AS first_listed_at, max(streak) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY content_id, run) AS streak FROM runs)
GROUP BY content_id
