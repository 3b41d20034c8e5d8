-- The reader group's unread records that have a usable key, when they are worked off in log order by quarters.
SELECT topic, partition_no, msg_offset, dump_line, place // ((backlog + 3) // 4) AS batch_no, end_offset AS saved_offset
FROM (
    SELECT *, row_number() OVER (ORDER BY partition_no, msg_offset) - 1 AS place, count(*) OVER () AS backlog
    FROM unread_records
)
JOIN log_ends USING (topic, partition_no)
WHERE NOT bad_key
