-- The reader group's unread records that have a usable key.
SELECT topic, partition_no, msg_offset, key_number, value_text, dump_line
FROM unread_records
WHERE NOT bad_key
