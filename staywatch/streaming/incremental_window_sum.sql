-- Every female total in every hour-long window, by adding each record to its 60 windows.
SELECT date_trunc('minute', arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, name, sum(stay_time)::BIGINT AS total_stay_time
FROM female_stays, range(60) AS slides(back)
GROUP BY window_start, name
