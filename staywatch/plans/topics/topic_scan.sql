-- The reader group's unread records.
SELECT topic, partition_no, msg_offset, msg_key, msg_value, sent_at, arrived_at FROM unread_records
