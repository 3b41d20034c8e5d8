-- Every line that is valid once its number is trimmed.
SELECT file_name, line_no, name, gender, trimmed_time AS stay_time
FROM parsed_lines
WHERE trimmed_time IS NOT NULL
