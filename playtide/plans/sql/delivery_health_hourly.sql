SELECT date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (verdict = 'success') AS successes, count(*) FILTER (verdict = 'error_body') AS error_bodies,
       count(*) FILTER (verdict = 'timeout') AS timeouts, count(*) FILTER (verdict = 'bad_status') AS bad_statuses,
       count(*) FILTER (verdict = 'success' AND turn > 1) AS double_deliveries,
       count(*) FILTER (latency_ms >= 2000) AS slow_calls,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY event_id, verdict ORDER BY attempted_at, attempt_id) AS turn FROM attempts)
GROUP BY hour_start
