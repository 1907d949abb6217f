SELECT event_id, content_id, row_number() OVER (ORDER BY event_id) AS seq,
       row_number() OVER (PARTITION BY content_id ORDER BY event_id) AS counter_after,
       event_id = max(event_id) OVER (PARTITION BY content_id) AS ends_as_latest
FROM source_events
