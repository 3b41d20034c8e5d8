-- The first three names of every ten minutes.
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY total_stay_time DESC, name)::INTEGER AS place,
       name, total_stay_time
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS window_start, name, sum(stay_time)::BIGINT AS total_stay_time
    FROM female_stays
    GROUP BY ALL
)
QUALIFY place <= 3
