SELECT content_id, count(*) FILTER (inserted) AS inserted_events, count(*) FILTER (NOT inserted) AS current_events,
       coalesce(sum(duration_ms), 0)::BIGINT AS current_duration_ms
FROM (
    SELECT content_id, true AS inserted, NULL AS duration_ms FROM first_copies
    UNION ALL
    SELECT content_id, false, duration_ms FROM current_versions
)
GROUP BY content_id
