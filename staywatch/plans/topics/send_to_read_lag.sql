-- The distribution of arrival minus send time per partition.
SELECT topic, partition_no, count(*) AS records, count(lag_ms) AS timed_records, count(*) FILTER (lag_ms < 0) AS negative_lags,
       min(lag_ms) AS min_ms,
       min(lag_ms) FILTER (100 * at_or_below >= 50 * timed) AS median_ms,
       min(lag_ms) FILTER (100 * at_or_below >= 99 * timed) AS p99_ms,
       max(lag_ms) AS max_ms, avg(lag_ms) AS mean_ms
FROM (
    SELECT *, count(lag_ms) OVER (PARTITION BY topic, partition_no ORDER BY lag_ms) AS at_or_below,
           count(lag_ms) OVER (PARTITION BY topic, partition_no) AS timed
    FROM (SELECT topic, partition_no, datediff('millisecond', sent_at, arrived_at) AS lag_ms FROM raw_records)
)
GROUP BY topic, partition_no
