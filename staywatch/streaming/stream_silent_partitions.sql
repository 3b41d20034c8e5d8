-- Arrivals after which a partition got nothing for more than half an hour.
SELECT topic, partition_no, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY topic, partition_no ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT topic, partition_no, arrived_at FROM raw_records)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > silent_from + INTERVAL 1800 SECOND
