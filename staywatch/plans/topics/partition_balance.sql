-- Records, bytes and odd keys per partition.
SELECT *, records / nullif(sum(records) OVER (PARTITION BY topic), 0) AS record_share
FROM (
    SELECT topic, partition_no, leader, count(msg_offset) AS records, coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
           count(msg_offset) - count(msg_key) AS null_keys,
           count(msg_key) FILTER (key_number IS DISTINCT FROM partition_no) AS foreign_keys
    FROM topic_partitions
    FULL JOIN records USING (topic, partition_no)
    GROUP BY ALL
)
