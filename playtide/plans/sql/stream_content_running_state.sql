SELECT content_id, count(*) OVER content AS counter, event_id AS newest_event_id, event_ts AS newest_event_ts,
       event_type AS newest_event_type, device AS newest_device, engagement_pct AS newest_engagement_pct,
       max_by(event_id, arrival) OVER content AS last_arrived_event_id
FROM first_copies
WINDOW content AS (PARTITION BY content_id)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY event_ts DESC, event_id DESC) = 1
