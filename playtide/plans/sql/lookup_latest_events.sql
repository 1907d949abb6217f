WITH writes AS (
    SELECT * FROM first_copies QUALIFY arrival = max(arrival) OVER (PARTITION BY content_id, arrived_at)
),
answers AS (
    SELECT request_id, r.content_id, w.event_id, w.event_ts, w.content_type, w.engagement_pct,
           r.asked_at < w.arrived_at + INTERVAL 1 HOUR AS hit
    FROM (SELECT *, make_timestamp(epoch_us(requested_at)) AS asked_at FROM latest_lookups) r
    ASOF LEFT JOIN writes w ON w.content_id = r.content_id AND r.asked_at >= w.arrived_at
)
SELECT request_id, content_id, CASE WHEN hit THEN 'hit' WHEN NOT hit THEN 'expired' ELSE 'absent' END AS outcome,
       if(hit, event_id, NULL) AS event_id, if(hit, event_ts, NULL) AS event_ts,
       if(hit, content_type, NULL) AS content_type, if(hit, engagement_pct, NULL) AS engagement_pct
FROM answers
