-- Every record numbered from 0, with the groups whose position has that many records below it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS new_offset FROM raw_records
),
moved AS (
    SELECT group_name, topic, partition_no,
           count(*) FILTER (msg_offset < next_offset AND next_offset <= end_offset) AS new_offset
    FROM positions JOIN log_ends USING (topic, partition_no) JOIN raw_records USING (topic, partition_no)
    WHERE next_offset IS NOT NULL
    GROUP BY ALL
)
SELECT topic, partition_no, msg_offset, new_offset, msg_key, msg_value, sent_at, coalesce(names, []) AS resuming_groups
FROM numbered
LEFT JOIN (SELECT topic, partition_no, new_offset, list(group_name ORDER BY group_name) AS names FROM moved GROUP BY ALL)
USING (topic, partition_no, new_offset)
