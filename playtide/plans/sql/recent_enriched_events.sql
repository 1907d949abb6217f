SELECT (row_number() OVER (ORDER BY event_id DESC))::INTEGER AS place, *
FROM enriched_history
QUALIFY place <= 5
