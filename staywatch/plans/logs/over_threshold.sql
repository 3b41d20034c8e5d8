-- The female totals above two hours.
SELECT name, total_stay_time FROM female_totals WHERE total_stay_time > 120
