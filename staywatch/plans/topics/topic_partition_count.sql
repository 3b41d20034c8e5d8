-- Listed, used and empty partitions per topic.
SELECT topic, count(listed.topic) AS listed_partitions, count(end_offset) AS partitions_with_data,
       count(*) - count(end_offset) AS empty_partitions
FROM topic_partitions AS listed
FULL JOIN log_ends USING (topic, partition_no)
GROUP BY ALL
