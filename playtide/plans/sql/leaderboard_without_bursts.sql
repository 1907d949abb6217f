WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM source_events
),
scores AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start, content_id,
           count(*) FILTER (recent <= 10) AS score, count(*) AS raw_score
    FROM paced GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY score DESC, content_id::VARCHAR DESC))::INTEGER AS place,
       content_id, score, raw_score
FROM scores WHERE score > 0
QUALIFY place <= 11
