-- Female users above two hours per day, and the part of that which was reported on a later day.
SELECT report_day, name, sum(stay_time)::BIGINT AS total_stay_time,
       coalesce(sum(stay_time) FILTER (received_at::DATE > report_day), 0)::BIGINT AS late_stay_time
FROM complete_reports
WHERE gender = 'female'
GROUP BY report_day, name
HAVING total_stay_time > 120
