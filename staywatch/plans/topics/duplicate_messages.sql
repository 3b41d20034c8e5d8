-- Records that repeat the send time, key and value of one at a lower offset.
SELECT topic, partition_no, msg_offset, min(msg_offset) OVER same_message AS first_offset,
       row_number() OVER same_message AS copy_no
FROM raw_records
WHERE sent_at IS NOT NULL
WINDOW same_message AS (PARTITION BY topic, partition_no, sent_at, msg_key, msg_value ORDER BY msg_offset)
QUALIFY copy_no > 1
