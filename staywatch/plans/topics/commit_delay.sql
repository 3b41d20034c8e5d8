-- The time from each record's arrival to the first commit past it.
SELECT partition_no, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records, count(delay_ms) AS covered_records,
       avg(delay_ms) AS mean_delay_ms, max(delay_ms) AS max_delay_ms
FROM (
    SELECT record.partition_no, msg_offset, arrived_at,
           datediff('millisecond', arrived_at, arg_min(committed_at, commit_id)) AS delay_ms
    FROM (SELECT * FROM raw_records WHERE topic = 'topic') AS record
    LEFT JOIN (SELECT * FROM commits WHERE group_name = 'consumergroup' AND topic = 'topic') AS saved
      ON saved.partition_no = record.partition_no AND next_offset > msg_offset
    GROUP BY record.partition_no, msg_offset, arrived_at
)
GROUP BY ALL
