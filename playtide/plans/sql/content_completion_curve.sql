SELECT content_id, tenth::INTEGER AS tenth, count(*) AS plays,
       count(*) FILTER (duration_ms >= tenth * length_seconds * 100) AS reached, reached / plays AS reached_share
FROM (SELECT *, unnest(range(1, 11)) AS tenth FROM enriched_history)
WHERE event_type = 'play' AND duration_ms >= 0 AND length_seconds > 0
GROUP BY content_id, tenth
