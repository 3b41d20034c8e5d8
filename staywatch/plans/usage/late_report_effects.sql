-- Changes to the daily lists, by the days between a report's own day and its receipt.
WITH deliveries AS (
    SELECT report_day, name, greatest(received_at::DATE - report_day, 0)::INTEGER AS days_late,
           count(*) AS reports, sum(stay_time) AS added
    FROM complete_reports
    WHERE gender = 'female'
    GROUP BY ALL
),
states AS (
    SELECT *, sum(added) OVER (PARTITION BY report_day, name ORDER BY days_late) > 120 AS listed FROM deliveries
),
changes AS (
    SELECT *, lag(listed, 1, false) OVER (PARTITION BY report_day, name ORDER BY days_late) AS was_listed FROM states
)
SELECT days_late, sum(reports)::BIGINT AS reports,
       count(*) FILTER (listed AND NOT was_listed) AS names_added,
       count(*) FILTER (was_listed AND NOT listed) AS names_removed
FROM changes
GROUP BY days_late
