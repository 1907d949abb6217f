SELECT f.event_id, arrived_at, min(attempted_at) AS confirmed_at, min(attempted_at) IS NULL AS overdue
FROM first_copies f LEFT JOIN attempts a
    ON a.event_id = f.event_id AND verdict = 'success'
    AND attempted_at BETWEEN arrived_at AND arrived_at + INTERVAL 10 MINUTE
GROUP BY f.event_id, arrived_at
