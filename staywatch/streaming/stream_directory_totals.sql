-- Messages and time per hour and gender on file.
SELECT date_trunc('hour', arrived_at) AS arrival_hour, directory_gender, count(*) AS messages,
       sum(stay_time)::BIGINT AS total_stay_time, count(*) FILTER (gender <> directory_gender) AS mismatches
FROM (
    SELECT topic_stays.*, coalesce(directory.gender, 'unlisted') AS directory_gender
    FROM topic_stays
    LEFT JOIN directory USING (name)
)
GROUP BY ALL
