-- Female users above two hours when padded numbers count.
SELECT name, sum(trimmed_time)::BIGINT AS total_stay_time
FROM parsed_lines
WHERE gender = 'female'
GROUP BY name
HAVING total_stay_time > 120
