-- The SQL job's table.
SELECT name, gender, trimmed_time AS stayTime
FROM parsed_lines
WHERE trimmed_time IS NOT NULL
