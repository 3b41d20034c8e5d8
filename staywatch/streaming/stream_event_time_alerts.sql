-- Alerts by send time, from messages sent within a minute of their arrival.
SELECT time_bucket(INTERVAL 10 SECOND, sent_at) - to_seconds(10 * back) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, name, sum(stay_time)::BIGINT AS total_stay_time
FROM female_stays, range(3) AS slides(back)
WHERE sent_at BETWEEN arrived_at - INTERVAL 60 SECOND AND arrived_at + INTERVAL 60 SECOND
GROUP BY window_start, name
HAVING total_stay_time > 27
