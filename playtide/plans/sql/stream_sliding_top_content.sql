SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, content_id::VARCHAR DESC))::INTEGER AS place,
       content_id, count(*) AS score
FROM (SELECT content_id, date_trunc('minute', event_ts) + to_minutes(unnest(range(1, 11))) AS window_end FROM first_copies)
GROUP BY window_end, content_id
QUALIFY place <= 11
