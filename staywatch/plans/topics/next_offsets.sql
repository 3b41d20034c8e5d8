-- The highest offset of each partition, plus one.
SELECT topic, partition_no, end_offset AS next_offset FROM log_ends
