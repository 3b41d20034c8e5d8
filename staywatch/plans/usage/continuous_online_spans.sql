-- Chains of overlapping or touching stays that last over two hours.
WITH stays AS (
    SELECT *, reported_at - to_minutes(stay_time) AS started_at
    FROM complete_reports
    WHERE gender = 'female' AND stay_time BETWEEN 1 AND 1440
),
marked AS (
    SELECT *, coalesce(started_at > max(reported_at) OVER (
        PARTITION BY name ORDER BY started_at, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS starts_span
    FROM stays
)
SELECT name, min(started_at) AS span_start, max(reported_at) AS span_end, count(*) AS reports,
       sum(stay_time)::BIGINT AS reported_minutes
FROM (SELECT *, count_if(starts_span) OVER (PARTITION BY name ORDER BY started_at, report_id) AS span FROM marked)
GROUP BY name, span
HAVING span_end > span_start + INTERVAL 120 MINUTE
