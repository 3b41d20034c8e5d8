-- The female totals above two hours as the pieces of one bracketed list.
SELECT entry, CASE WHEN entry = min(entry) OVER () THEN '[' ELSE '' END || entry
           || CASE WHEN entry = max(entry) OVER () THEN ']' ELSE ', ' END AS list_text
FROM (SELECT name || ',' || total_stay_time AS entry FROM female_totals WHERE total_stay_time > 120)
UNION ALL
SELECT NULL, '[]' WHERE NOT EXISTS (FROM female_totals WHERE total_stay_time > 120)
