SELECT (row_number() OVER (ORDER BY sum(event_count) DESC, content_id::VARCHAR DESC))::INTEGER AS place,
       content_id, sum(event_count)::BIGINT AS score
FROM live_buckets
WHERE bucket_start BETWEEN TIMESTAMP '2026-01-09 09:21:00' AND TIMESTAMP '2026-01-09 09:30:00'
GROUP BY content_id
QUALIFY place <= 11
