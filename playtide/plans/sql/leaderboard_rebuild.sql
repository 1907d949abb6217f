SELECT (row_number() OVER (ORDER BY score DESC, content_id::VARCHAR DESC))::INTEGER AS place, content_id, score
FROM recent_scores
QUALIFY place <= 11
