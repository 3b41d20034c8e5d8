-- Names that only the strict 32-bit sum, or only the trimmed 64-bit sum, puts above two hours.
SELECT name,
       coalesce(sum(strict_time), 0)::BIGINT AS strict_total,
       (((strict_total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INTEGER AS wrapped_total,
       sum(trimmed_time)::BIGINT AS trimmed_total,
       CASE WHEN wrapped_total > 120 THEN 'plain' ELSE 'sql' END AS listed_by
FROM parsed_lines
WHERE gender = 'female' AND trimmed_time IS NOT NULL
GROUP BY name
HAVING (wrapped_total > 120) <> (trimmed_total > 120)
