SELECT topic_partition, topic_offset, event_id, content_id, arrived_at AS accepted_at, acceptance
FROM accepted_copies
