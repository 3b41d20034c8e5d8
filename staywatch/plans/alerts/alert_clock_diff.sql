-- Windows that alert by exactly one of arrival time and send time.
WITH by_arrival AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(10 * back) AS window_start, name, sum(stay_time) AS total
    FROM female_stays, range(3) AS slides(back)
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
),
by_send AS (
    SELECT time_bucket(INTERVAL 10 SECOND, sent_at) - to_seconds(10 * back) AS window_start, name, sum(stay_time) AS total
    FROM female_stays, range(3) AS slides(back)
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, name, coalesce(by_arrival.total, 0)::BIGINT AS arrival_total,
       coalesce(by_send.total, 0)::BIGINT AS send_total,
       CASE WHEN arrival_total > 27 THEN 'arrival' ELSE 'send' END AS raised_by
FROM by_arrival
FULL JOIN by_send USING (window_start, name)
WHERE (arrival_total > 27) <> (send_total > 27)
