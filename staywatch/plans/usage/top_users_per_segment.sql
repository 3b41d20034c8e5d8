-- The first ten names of each day and gender.
SELECT report_day, gender,
       row_number() OVER (PARTITION BY report_day, gender ORDER BY total_stay_time DESC, name)::INTEGER AS place,
       name, total_stay_time
FROM daily_totals
QUALIFY place <= 10
