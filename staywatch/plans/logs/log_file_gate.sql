-- Each file's failures under both parsing rules.
SELECT file_name,
       count(*) AS line_count,
       count(*) - count(strict_time) AS strict_failures,
       count(*) - count(trimmed_time) AS trimmed_failures,
       min(line_no) FILTER (strict_time IS NULL) AS first_failure_line,
       CASE WHEN strict_failures = 0 THEN 'clean' WHEN trimmed_failures = 0 THEN 'needs_trim' ELSE 'refused' END AS verdict
FROM parsed_lines
GROUP BY file_name
