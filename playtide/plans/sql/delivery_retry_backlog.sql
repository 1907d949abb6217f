SELECT event_id, arrived_at, count(attempt_id) AS attempts, max(attempted_at) AS last_attempt_at,
       coalesce(last(verdict ORDER BY attempted_at, attempt_id), 'never_sent') AS last_failure
FROM first_copies LEFT JOIN attempts USING (event_id)
GROUP BY event_id, arrived_at
HAVING count(*) FILTER (verdict = 'success') = 0
