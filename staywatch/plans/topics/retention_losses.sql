-- Every record held against every group's first commit past it, under each retention.
WITH log AS (
    SELECT topic, partition_no, msg_offset,
           max(epoch_us(arrived_at)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS kept_from
    FROM raw_records
),
reads AS (
    SELECT followed.group_name, log.topic, log.partition_no, msg_offset, kept_from,
           coalesce(min(epoch_us(committed_at)), (
               SELECT max(epoch_us(moment)) FROM (SELECT arrived_at AS moment FROM raw_records UNION SELECT committed_at FROM commits)
           )) AS read_at
    FROM log
    JOIN (SELECT DISTINCT group_name, topic FROM commits) AS followed USING (topic)
    LEFT JOIN (SELECT * FROM commits JOIN log_ends USING (topic, partition_no) WHERE next_offset <= end_offset) AS saved
      ON (saved.group_name, saved.topic, saved.partition_no) = (followed.group_name, log.topic, log.partition_no)
     AND next_offset > msg_offset
    GROUP BY followed.group_name, log.topic, log.partition_no, msg_offset, kept_from
),
trials AS (
    SELECT reads.*, coalesce(hours || 'h', 'configured') AS setting,
           coalesce(hours * 3600000::BIGINT, CASE WHEN configured >= 0 THEN configured END) AS retention_ms,
           kept_from + retention_ms::HUGEINT * 1000 < read_at AS lost
    FROM reads
    LEFT JOIN (SELECT DISTINCT topic, retention_ms AS configured FROM topic_settings) USING (topic),
    (SELECT unnest([6, 12, 24, 48, NULL]) AS hours)
)
SELECT group_name, topic, partition_no, setting, retention_ms, count(*) FILTER (lost) AS lost_records,
       min(msg_offset) FILTER (lost) AS first_lost_offset, max(msg_offset) FILTER (lost) AS last_lost_offset
FROM trials
GROUP BY ALL
