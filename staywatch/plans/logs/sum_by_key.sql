-- The total of each female user.
SELECT name, total_stay_time FROM female_totals
