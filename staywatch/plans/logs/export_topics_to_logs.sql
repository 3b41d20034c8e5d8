-- Seconds per day and user, and by how many whole minutes each day moves the user's running total.
WITH days AS (
    SELECT arrived_at::DATE AS log_day, name, gender, sum(stay_time)::BIGINT AS stay_seconds
    FROM topic_stays
    WHERE NOT regexp_matches(name || gender, '[\r\n]')
    GROUP BY ALL
),
running AS (SELECT *, sum(stay_seconds) OVER (PARTITION BY name, gender ORDER BY log_day) AS so_far FROM days)
SELECT * EXCLUDE (so_far), (floor(so_far / 60) - floor((so_far - stay_seconds) / 60))::BIGINT AS stay_minutes
FROM running
