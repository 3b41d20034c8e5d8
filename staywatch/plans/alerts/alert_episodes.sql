-- Runs of a name's alerts that start ten seconds apart.
SELECT name, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts,
       max(total_stay_time) AS peak_total
FROM (
    SELECT *, window_start - to_seconds(10 * row_number() OVER (PARTITION BY name ORDER BY window_start)) AS episode
    FROM alerts
)
GROUP BY name, episode
