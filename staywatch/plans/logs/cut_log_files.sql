-- Files whose whole content is the beginning of a longer file, each with the longest such file.
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, count(*) AS line_count
    FROM activity_lines
    GROUP BY file_name
)
SELECT cut.file_name, whole.file_name AS whole_file, cut.line_count, whole.line_count AS whole_line_count
FROM files AS cut
JOIN files AS whole ON cut.content[1] = whole.content[1] AND cut.line_count < whole.line_count
WHERE cut.content = whole.content[:cut.line_count]
QUALIFY row_number() OVER (PARTITION BY cut.file_name ORDER BY whole.line_count DESC, whole.file_name) = 1
