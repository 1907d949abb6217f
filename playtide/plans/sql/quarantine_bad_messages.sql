SELECT topic_partition, topic_offset, reason, if(reason = 'bad_field', bad_field, NULL) AS field_name, value_bytes
FROM judged_messages
WHERE reason IS NOT NULL
