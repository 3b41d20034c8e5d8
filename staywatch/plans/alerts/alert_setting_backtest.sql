-- The alerts of twelve settings, by listing every window.
WITH lengths AS (SELECT unnest([30, 60, 120, 300]) AS window_seconds),
totals AS (
    SELECT window_seconds, time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(back) AS window_start,
           name, sum(stay_time) AS total
    FROM female_stays, (SELECT window_seconds, unnest(range(0, window_seconds, 10)) AS back FROM lengths)
    GROUP BY ALL
)
SELECT setting.window_seconds, alert_percent, count(name) AS alerts, count(DISTINCT name) AS alerted_names
FROM (SELECT window_seconds, unnest([50, 70, 90]) AS alert_percent FROM lengths) AS setting
LEFT JOIN totals ON totals.window_seconds = setting.window_seconds AND 100 * total > alert_percent * setting.window_seconds
GROUP BY ALL
