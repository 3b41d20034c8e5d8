-- Each name's first alert, and then always the first one that starts a minute or more later.
WITH RECURSIVE notified AS (
    SELECT name, min(window_start) AS window_start FROM alerts GROUP BY name
    UNION ALL
    SELECT alerts.name, min(alerts.window_start)
    FROM notified
    JOIN alerts ON alerts.name = notified.name AND alerts.window_start >= notified.window_start + INTERVAL 60 SECOND
    GROUP BY alerts.name
)
SELECT name, window_start, total_stay_time FROM notified JOIN alerts USING (name, window_start)
