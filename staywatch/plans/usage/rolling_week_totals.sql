-- Each day's total beside that of the seven days ending with it.
SELECT day.name, day.report_day, day.total_stay_time AS day_stay_time,
       sum(week.total_stay_time)::BIGINT AS week_stay_time, count(*)::INTEGER AS active_days
FROM daily_totals AS day
JOIN daily_totals AS week
  ON week.name = day.name AND week.gender = day.gender AND week.report_day BETWEEN day.report_day - 6 AND day.report_day
WHERE day.gender = 'female'
GROUP BY ALL
