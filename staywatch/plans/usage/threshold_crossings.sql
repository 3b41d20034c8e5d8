-- The first report of each name and day with a running total above two hours.
SELECT *
FROM (
    SELECT report_day, name, report_id, reported_at AS crossed_at,
           sum(stay_time) OVER so_far::BIGINT AS running_total, count(*) OVER so_far AS reports_so_far
    FROM complete_reports
    WHERE gender = 'female'
    WINDOW so_far AS (PARTITION BY report_day, name ORDER BY reported_at, report_id)
)
WHERE running_total > 120
QUALIFY row_number() OVER (PARTITION BY report_day, name ORDER BY reports_so_far) = 1
