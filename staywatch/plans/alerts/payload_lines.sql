-- The text of each activity message.
SELECT topic, partition_no, msg_offset, value_text AS line_text
FROM records
WHERE topic IN ('topic', 'topic_mobile')
