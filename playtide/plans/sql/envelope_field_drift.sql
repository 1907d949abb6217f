SELECT member.key AS field_name,
       member.key IN ('id', 'content_id', 'user_id', 'event_type', 'event_ts', 'duration_ms', 'device') AS declared,
       count(*) AS messages, count(*) FILTER (member.type = 'NULL') AS null_values,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM (SELECT arrived_at, doc FROM messages WHERE json_type(doc, '$.after') = 'OBJECT') m,
     json_each(m.doc, '$.after') AS member
GROUP BY member.key
