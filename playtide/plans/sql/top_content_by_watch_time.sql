SELECT event_date, content_id, content_type, (row_number() OVER ranking)::INTEGER AS place,
       count(*) AS plays, sum(duration_ms) / 1000 AS engagement_seconds
FROM (SELECT *, event_ts::DATE AS event_date FROM enriched_history WHERE event_type = 'play' AND duration_ms > 0)
GROUP BY event_date, content_id, content_type
WINDOW ranking AS (PARTITION BY event_date, content_type ORDER BY sum(duration_ms) DESC, content_id::VARCHAR DESC)
QUALIFY place <= 11
