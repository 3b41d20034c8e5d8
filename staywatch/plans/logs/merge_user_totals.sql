-- Time, lines and files per name and gender.
SELECT name, gender, sum(strict_time)::BIGINT AS total_stay_time, count(*) AS line_count,
       count(DISTINCT file_name) AS file_count
FROM parsed_lines
WHERE strict_time IS NOT NULL
GROUP BY name, gender
