-- Every line that is valid as it stands.
SELECT file_name, line_no, name, gender, strict_time AS stay_time
FROM parsed_lines
WHERE strict_time IS NOT NULL
