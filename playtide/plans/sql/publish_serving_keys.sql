SELECT 'content:count:' || content_id AS entry_key, '' AS member, count(*) AS entry_value, NULL::TIMESTAMP AS expires_at
FROM first_copies GROUP BY content_id
UNION ALL
SELECT 'content:last:' || content_id, '', max_by(event_id, arrival), max(arrived_at) + INTERVAL 1 HOUR
FROM first_copies GROUP BY content_id HAVING max(arrived_at) > TIMESTAMP '2026-01-09 08:30:20'
UNION ALL
SELECT 'top:content:bucket:' || strftime(bucket_start, '%Y%m%d%H%M'), content_id::VARCHAR, event_count, expires_at
FROM live_buckets
