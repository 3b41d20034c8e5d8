-- Name and time of each valid line of a female user.
SELECT name, strict_time AS stay_time
FROM parsed_lines
WHERE strict_time IS NOT NULL AND gender = 'female'
