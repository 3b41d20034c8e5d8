-- Female users above two hours, with their number of lines.
SELECT * FROM female_totals WHERE total_stay_time > 120
