-- Files whose whole content equals that of a file with an earlier name.
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS kept_file, len(content) AS line_count
FROM (SELECT file_name, list(line_text ORDER BY line_no) AS content FROM activity_lines GROUP BY file_name)
QUALIFY file_name <> kept_file
