SELECT content_id, coalesce(carried_count, 0) AS carried_count, coalesce(gained, 0) AS added,
       coalesce(carried_count, 0) + coalesce(gained, 0) AS counter, latest_event_id,
       coalesce(minutes, 0) AS buckets_touched
FROM content_counters FULL JOIN (
    SELECT content_id, count(*) AS gained, max(event_id) AS latest_event_id,
           count(DISTINCT date_trunc('minute', event_ts)) AS minutes
    FROM source_events ANTI JOIN live_markers USING (event_id)
    GROUP BY content_id
) USING (content_id)
