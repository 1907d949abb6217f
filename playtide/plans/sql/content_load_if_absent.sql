SELECT content_id, content_type, length_seconds, 'catalog' AS origin FROM content_catalog
UNION ALL
SELECT content_id, content_type, length_seconds, 'load' FROM loaded_titles
