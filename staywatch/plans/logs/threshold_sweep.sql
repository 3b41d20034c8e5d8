-- The names above each half hour from 0 to 10 hours.
SELECT threshold::INTEGER AS threshold,
       count(name) AS heavy_names,
       coalesce(sum(total_stay_time), 0)::BIGINT AS heavy_stay_time,
       count(name) / nullif((SELECT count(*) FROM female_totals), 0) AS name_share
FROM range(0, 601, 30) AS thresholds(threshold)
LEFT JOIN female_totals ON total_stay_time > threshold
GROUP BY threshold
