-- The lowest offset sent at or after each hour, or else the end of the log.
SELECT topic, partition_no, mark_time,
       coalesce(min(msg_offset) FILTER (sent_at >= mark_time), max(msg_offset) + 1) AS start_offset
FROM topic_partitions
JOIN (SELECT DISTINCT topic, date_trunc('hour', arrived_at) AS mark_time FROM raw_records) USING (topic)
LEFT JOIN raw_records USING (topic, partition_no)
GROUP BY ALL
