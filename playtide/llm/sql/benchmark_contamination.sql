WITH texts AS (
    SELECT is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           row_number() OVER () AS text_id
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)
), placed AS (
    SELECT is_item, doc_id, item_id, n_words, place,
           list(word) OVER (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
), windows AS (
    SELECT item_id, ahead AS words FROM placed WHERE is_item AND (place = 1 OR len(ahead) = 10)
), occurrences AS (
    SELECT doc_id, windows.item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT doc_id, place, size, ahead[1:size] AS words
          FROM placed, (SELECT DISTINCT len(words) AS size FROM windows)
          WHERE NOT is_item AND len(ahead) >= size)
    JOIN windows USING (words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
