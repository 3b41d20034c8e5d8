-- Each cohort's active days, with its members counted from their first and last days.
WITH stays AS (SELECT * FROM complete_reports WHERE gender = 'female' AND stay_time > 0),
members AS (SELECT name, min(report_day) AS cohort_day, max(report_day) AS last_day FROM stays GROUP BY name),
days AS (
    SELECT cohort_day, report_day, count(DISTINCT name) AS active_users, sum(stay_time)::BIGINT AS total_stay_time
    FROM stays JOIN members USING (name)
    GROUP BY ALL
)
SELECT cohort_day, (report_day - cohort_day)::INTEGER AS day_no, count(*) AS cohort_users, active_users,
       count(*) FILTER (last_day >= report_day) AS remaining_users, total_stay_time,
       active_users / cohort_users AS active_share
FROM days JOIN members USING (cohort_day)
GROUP BY cohort_day, report_day, active_users, total_stay_time
