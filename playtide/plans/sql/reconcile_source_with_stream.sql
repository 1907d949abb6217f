SELECT event_id, finding, if(finding = 'differs', unequal, NULL) AS differing_fields
FROM (
    SELECT event_id,
           CASE WHEN f.event_id IS NULL THEN 'not_streamed' WHEN s.event_id IS NULL THEN 'not_in_source'
                ELSE 'differs' END AS finding,
           concat_ws(',', if(s.content_id IS DISTINCT FROM f.content_id, 'content_id', NULL),
                     if(s.user_id IS DISTINCT FROM f.user_id, 'user_id', NULL),
                     if(s.event_type IS DISTINCT FROM f.event_type, 'event_type', NULL),
                     if(s.event_ts IS DISTINCT FROM f.event_ts, 'event_ts', NULL),
                     if(s.duration_ms IS DISTINCT FROM f.duration_ms, 'duration_ms', NULL),
                     if(s.device IS DISTINCT FROM f.device, 'device', NULL)) AS unequal
    FROM source_events s FULL JOIN first_copies f USING (event_id)
)
WHERE unequal <> ''
