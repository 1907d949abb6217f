SELECT date_trunc('minute', event_ts) AS bucket_start, content_id, strftime(event_ts, '%Y%m%d%H%M') AS minute_key,
       count(*) AS event_count
FROM first_copies
GROUP BY ALL
