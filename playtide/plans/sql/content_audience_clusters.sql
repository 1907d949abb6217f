WITH RECURSIVE links AS MATERIALIZED (
    SELECT content_id, partner_id FROM audience_overlaps WHERE shared_users >= 3 AND 5 * shared_users >= in_either
),
reachable AS (
    SELECT DISTINCT content_id, content_id AS reached FROM source_events
    UNION
    SELECT r.content_id, l.partner_id FROM reachable r JOIN links l ON l.content_id = r.reached
)
SELECT content_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY content_id
