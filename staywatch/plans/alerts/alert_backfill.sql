-- Female totals above 54 per minute of send time.
SELECT date_trunc('minute', sent_at) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       name, sum(stay_time)::BIGINT AS total_stay_time
FROM female_stays
WHERE sent_at IS NOT NULL
GROUP BY window_start, name
HAVING total_stay_time > 54
