SELECT content_id,
       (row_number() OVER (PARTITION BY content_id ORDER BY shared_users / in_either DESC, partner_id))::INTEGER AS place,
       partner_id AS similar_content_id, shared_users, shared_users / in_either AS similarity
FROM audience_overlaps
WHERE shared_users >= 2
QUALIFY place <= 10
