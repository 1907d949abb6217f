SELECT bucket_start, count(*) FILTER (NOT late) AS on_time_events, count(*) FILTER (late) AS late_events,
       count(DISTINCT content_id) FILTER (late) AS late_contents, max(arrived_at) FILTER (late) AS last_late_at
FROM (SELECT *, arrived_at >= bucket_start + INTERVAL 16 MINUTE AS late FROM bucket_writes)
GROUP BY bucket_start
