-- Reports, users and time at four levels of day and gender.
SELECT ['day_gender', 'day', 'gender', 'all'][grouping(report_day, gender) + 1] AS group_level,
       report_day, gender, count(*) AS reports, count(DISTINCT name) AS users,
       coalesce(sum(stay_time), 0)::BIGINT AS total_stay_time
FROM reports
WHERE name IS NOT NULL AND reported_at IS NOT NULL
GROUP BY CUBE (report_day, gender)
HAVING count(*) > 0
