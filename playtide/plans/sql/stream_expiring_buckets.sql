SELECT bucket_start, life, min(arrived_at) AS opened_at, max(arrived_at) + INTERVAL 900 SECOND AS expires_at,
       count(DISTINCT content_id) AS members, count(*) AS event_count, max(score) AS top_score
FROM (SELECT *, count(*) OVER (PARTITION BY bucket_start, life, content_id) AS score FROM bucket_writes)
GROUP BY bucket_start, life
