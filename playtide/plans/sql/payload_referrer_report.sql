SELECT if(json_type(doc, '$.referrer') = 'VARCHAR', json_extract_string(doc, '$.referrer'), NULL) AS referrer,
       if(json_type(doc, '$.app') = 'VARCHAR', json_extract_string(doc, '$.app'), NULL) AS app,
       count(*) AS event_count, count(DISTINCT user_id) AS users, count(stall_count) AS stall_reports,
       coalesce(sum(stall_count), 0)::BIGINT AS stalls
FROM (
    SELECT user_id, if(json_valid(raw_payload), raw_payload, NULL) AS doc,
           json_extract(doc, '$.player.stalls')::VARCHAR AS stall_text,
           if(regexp_full_match(stall_text, '-?\d+'), try_cast(stall_text AS INTEGER), NULL) AS stall_count
    FROM engagement_events
)
GROUP BY ALL
