SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages, count(*) FILTER (is_first) AS first_inserts,
       count(*) FILTER (kind = 'c' AND NOT is_first) AS repeat_inserts, count(*) FILTER (kind = 'u') AS updates,
       count(*) FILTER (kind = 'd') AS deletes, count(*) FILTER (kind = 'r') AS snapshot_reads,
       count(reason) AS invalid_messages, coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, if(reason IS NULL, op, NULL) AS kind, arrival IN (SELECT arrival FROM first_copies) AS is_first
    FROM judged_messages
)
GROUP BY hour_start
