-- The female totals above two hours, as lines.
SELECT name || ',' || total_stay_time AS result_line FROM female_totals WHERE total_stay_time > 120
