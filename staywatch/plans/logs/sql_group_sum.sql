-- The total of each name under each gender, with padded numbers counted.
SELECT gender, name, sum(trimmed_time)::BIGINT AS total_stay_time
FROM parsed_lines
WHERE trimmed_time IS NOT NULL
GROUP BY gender, name
