-- How far each record's send time lies behind the latest one at a lower offset.
SELECT topic, partition_no, count(*) AS timed_records,
       count(*) FILTER (lateness > 0) AS late_records, count(*) FILTER (lateness > 10000) AS over_10s,
       count(*) FILTER (lateness > 60000) AS over_1m, count(*) FILTER (lateness > 3600000) AS over_1h,
       max(lateness) AS max_lateness_ms
FROM (
    SELECT topic, partition_no,
           datediff('millisecond', sent_at, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)) AS lateness
    FROM raw_records
    WHERE sent_at IS NOT NULL
)
GROUP BY topic, partition_no
