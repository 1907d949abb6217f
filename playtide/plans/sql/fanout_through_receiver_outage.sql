SELECT event_id, content_id, count(*) FILTER (arrived_at < TIMESTAMP '2026-01-05 13:00:00') AS delivered_before,
       count(*) - delivered_before AS pending, pending AS delivered_after,
       (sum(count(*)) OVER (PARTITION BY content_id))::BIGINT AS counter
FROM accepted_copies
GROUP BY event_id, content_id
