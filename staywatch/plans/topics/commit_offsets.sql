-- The reader group's positions before and after reading what is unread.
SELECT topic, partition_no, saved.next_offset AS previous_offset,
       coalesce(run.next_offset, saved.next_offset) AS next_offset, coalesce(records_read, 0) AS records_read
FROM (SELECT * FROM positions WHERE group_name = 'consumergroup' AND topic = 'topic' AND next_offset IS NOT NULL) AS saved
FULL JOIN (
    SELECT topic, partition_no, max(msg_offset) + 1 AS next_offset, count(*) AS records_read
    FROM unread_records
    GROUP BY ALL
) AS run USING (topic, partition_no)
