-- The rows that each cleared user owns in each table, and the rows of that table that no cleared user owns.
WITH erased AS (SELECT name FROM directory WHERE gender IS NULL),
owners AS (
    SELECT 'activity_lines' AS table_name, fields[1] AS name, 1 AS copies FROM split_lines
    UNION ALL SELECT 'activity_reports', name, 1 FROM activity_reports
    UNION ALL SELECT 'topic_records', string_split(value_text, ',')[1], copies FROM records
    UNION ALL SELECT 'send_receipts', string_split(send_text, ',')[1], 1 FROM send_receipts
    UNION ALL SELECT 'user_directory', name, 1 FROM user_directory
)
SELECT name, table_name, coalesce(owned, 0)::BIGINT AS erased_rows, coalesce(kept, 0)::BIGINT AS kept_rows
FROM (
    SELECT name,
           unnest(['activity_lines', 'activity_reports', 'topic_records', 'send_receipts', 'user_directory']) AS table_name
    FROM erased
)
LEFT JOIN (SELECT table_name, name, sum(copies) AS owned FROM owners GROUP BY ALL) USING (table_name, name)
LEFT JOIN (SELECT table_name, sum(copies) AS kept FROM owners ANTI JOIN erased USING (name) GROUP BY ALL) USING (table_name)
