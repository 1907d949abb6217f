WITH RECURSIVE offers AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, arrival) AS turn
    FROM (
        SELECT event_id, content_id, arrived_at, arrival, 'stream' AS writer FROM inserts
        UNION ALL
        SELECT event_id, content_id, TIMESTAMP '2026-01-08 10:00:00', 0, 'backfill' FROM source_events
        WHERE event_ts >= TIMESTAMP '2026-01-08 09:00:00' AND event_ts < TIMESTAMP '2026-01-08 10:00:00'
    )
),
turns AS (
    SELECT event_id, min(turn) AS turn, min(arrived_at) AS arrived_at FROM offers GROUP BY event_id
    UNION ALL
    SELECT o.event_id, min(o.turn), min(o.arrived_at)
    FROM turns t JOIN offers o ON o.event_id = t.event_id AND o.arrived_at >= t.arrived_at + INTERVAL 24 HOUR
    GROUP BY o.event_id
),
accepted AS (SELECT * FROM offers SEMI JOIN turns USING (turn))
SELECT a.event_id, a.arrived_at AS accepted_at, a.content_id, a.writer,
       count(*) FILTER (o.writer = 'stream') AS refused_stream, count(*) FILTER (o.writer = 'backfill') AS refused_backfill,
       (SELECT count(*) FROM inserts WHERE event_id = a.event_id)
           + (SELECT count(*) FROM accepted WHERE event_id = a.event_id AND writer = 'backfill') AS table_rows,
       (SELECT count(*) FROM accepted WHERE event_id = a.event_id AND writer = 'stream') AS posts,
       (SELECT count(*) FROM accepted WHERE content_id = a.content_id) AS counter
FROM accepted a
LEFT JOIN offers o ON o.event_id = a.event_id AND o.turn > a.turn AND o.arrived_at < a.arrived_at + INTERVAL 24 HOUR
GROUP BY a.event_id, a.arrived_at, a.content_id, a.writer
