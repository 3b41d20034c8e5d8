-- The distinct names whose stay covers each quarter hour.
SELECT mark_time, gender, count(DISTINCT name) AS online_users
FROM (
    SELECT *, reported_at - to_minutes(stay_time) AS started_at,
           unnest(range(time_bucket(INTERVAL 15 MINUTE, started_at), reported_at, INTERVAL 15 MINUTE)) AS mark_time
    FROM complete_reports
    WHERE gender IS NOT NULL AND stay_time BETWEEN 1 AND 1440
)
WHERE mark_time >= started_at
GROUP BY mark_time, gender
