-- Names with several reported genders, or with one that is not the directory's.
SELECT name, directory.gender AS directory_gender, list_sort(list(DISTINCT reports.gender)) AS genders,
       coalesce(sum(stay_time) FILTER (reports.gender = 'female'), 0)::BIGINT AS female_stay_time,
       coalesce(sum(stay_time) FILTER (reports.gender <> 'female'), 0)::BIGINT AS other_stay_time
FROM reports
LEFT JOIN directory USING (name)
WHERE name IS NOT NULL AND reports.gender IS NOT NULL
GROUP BY name, directory_gender
HAVING count(DISTINCT reports.gender) > 1 OR min(reports.gender) <> directory_gender
