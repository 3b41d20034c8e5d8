-- Neighbouring offsets that differ by more than one.
SELECT topic, partition_no, lag(msg_offset) OVER in_log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_log - 1 AS missing_count,
       lag(arrived_at) OVER in_log AS arrived_before, arrived_at AS arrived_after
FROM raw_records
WINDOW in_log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
