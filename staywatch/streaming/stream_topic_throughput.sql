-- Records, bytes and offsets per partition and minute.
SELECT topic, partition_no, date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS records,
       sum(payload_bytes)::BIGINT AS payload_bytes, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM records
GROUP BY ALL
