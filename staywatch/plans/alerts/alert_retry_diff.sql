-- Windows that alert either with or without the later copies of retried messages, but not both ways.
WITH retries AS (
    SELECT topic, partition_no, msg_offset
    FROM raw_records
    WHERE sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, sent_at, msg_key, msg_value ORDER BY msg_offset) > 1
),
retried AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(10 * back) AS window_start, name,
           sum(stay_time)::BIGINT AS retried_stay_time
    FROM female_stays JOIN retries USING (topic, partition_no, msg_offset), range(3) AS slides(back)
    GROUP BY ALL
)
SELECT window_start, window_end, name, total_stay_time, retried_stay_time,
       CASE WHEN total_stay_time > 27 THEN 'raised' ELSE 'hidden' END AS effect
FROM window_totals
JOIN retried USING (window_start, name)
WHERE (total_stay_time > 27) <> (total_stay_time - retried_stay_time > 27)
