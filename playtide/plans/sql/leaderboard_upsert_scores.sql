WITH stored AS (
    SELECT content_id, score, make_timestamp(max(epoch_us(updated_at)) OVER ()) AS written_at
    FROM board_scores
    QUALIFY written_at > TIMESTAMP '2026-01-09 09:28:20'
)
SELECT content_id, coalesce(u.score, s.score) AS score,
       CASE WHEN u.score IS NULL THEN 'kept' WHEN s.score IS NULL THEN 'added' ELSE 'overwritten' END AS outcome,
       if(EXISTS (FROM recent_scores), TIMESTAMP '2026-01-09 09:30:20', written_at) + INTERVAL 120 SECOND AS expires_at
FROM stored s FULL JOIN recent_scores u USING (content_id)
