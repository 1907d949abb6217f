WITH kept AS (
    SELECT * REPLACE (coalesce(lsn, 0) AS lsn) FROM changes
    QUALIFY row_number() OVER (PARTITION BY event_id, coalesce(lsn, 0) ORDER BY arrival) = 1
)
SELECT event_id, (count(*) FILTER (op <> 'd') OVER history)::INTEGER AS version_number, lsn, op,
       content_id, duration_ms, device, arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to,
       lead(op) OVER history AS closed_by
FROM kept
WINDOW history AS (PARTITION BY event_id ORDER BY lsn)
QUALIFY op <> 'd'
