-- The earliest arrival at or above each saved position, and its age at the newest arrival of all.
SELECT group_name, topic, partition_no, next_offset, min(arrived_at) AS oldest_unread_at,
       datediff('millisecond', oldest_unread_at, (SELECT max(arrived_at) FROM raw_records)) AS waiting_ms
FROM positions
JOIN raw_records USING (topic, partition_no)
WHERE msg_offset >= next_offset
GROUP BY group_name, topic, partition_no, next_offset
