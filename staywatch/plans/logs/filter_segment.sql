-- The valid lines of female users.
SELECT file_name, line_no, name, gender, strict_time AS stay_time
FROM parsed_lines
WHERE strict_time IS NOT NULL AND gender = 'female'
