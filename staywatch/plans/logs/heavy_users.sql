-- Female users above two hours, with their result lines.
SELECT name, total_stay_time, name || ',' || total_stay_time AS result_line
FROM female_totals
WHERE total_stay_time > 120
