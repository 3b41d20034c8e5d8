-- A name's messages, divided wherever more than 30 seconds pass.
WITH marked AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at) + INTERVAL 30 SECOND, true)
        AS starts_session
    FROM female_stays
)
SELECT name, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS messages,
       sum(stay_time)::BIGINT AS total_stay_time
FROM (SELECT *, count_if(starts_session) OVER (PARTITION BY name ORDER BY arrived_at) AS session FROM marked)
GROUP BY name, session
