-- Runs of two or more consecutive heavy days.
SELECT name, min(report_day) AS first_day, max(report_day) AS last_day, count(*)::INTEGER AS streak_days,
       sum(total_stay_time)::BIGINT AS total_stay_time
FROM (
    SELECT *, report_day - row_number() OVER (PARTITION BY name ORDER BY report_day)::INTEGER AS streak
    FROM daily_totals
    WHERE gender = 'female' AND total_stay_time > 120
)
GROUP BY name, streak
HAVING count(*) >= 2
