SELECT event_id, if(skipped, 'skipped', 'sent') AS outcome, if(skipped, 0, if(event_id % 10 = 0, 2, 1)) AS calls
FROM (
    SELECT event_id, event_id IN (
        SELECT event_id FROM attempts WHERE verdict = 'success' AND attempted_at > TIMESTAMP '2026-01-08 09:30:20'
    ) AS skipped
    FROM first_copies
)
