-- The state of each group's position, and the records that it has yet to read.
WITH states AS (
    SELECT group_name, topic, partition_no, next_offset, end_offset,
           CASE WHEN end_offset IS NULL THEN 'no_records'
                WHEN next_offset IS NULL THEN 'no_position'
                WHEN next_offset > end_offset THEN 'past_end'
                WHEN next_offset < lowest THEN 'before_start'
                ELSE 'ok' END AS position_state
    FROM (SELECT * FROM (SELECT DISTINCT group_name, topic FROM commits) JOIN log_ends USING (topic))
    FULL JOIN positions USING (group_name, topic, partition_no)
)
SELECT states.*, count(msg_offset) FILTER (position_state <> 'ok' OR msg_offset >= next_offset) AS unread_records
FROM states
LEFT JOIN raw_records USING (topic, partition_no)
GROUP BY ALL
