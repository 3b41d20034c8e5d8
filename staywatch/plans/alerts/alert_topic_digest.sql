-- The alert topic's well-formed messages per day and name.
SELECT arrived_at::DATE AS alert_day, split_part(value_text, ',', 1) AS name, count(*) AS alerts,
       max(total) AS peak_total, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM (SELECT *, try_cast(split_part(value_text, ',', 2) AS BIGINT) AS total FROM records)
WHERE topic = 'default' AND regexp_full_match(value_text, '[^,]*,[+-]?[0-9]+') AND total IS NOT NULL
GROUP BY ALL
