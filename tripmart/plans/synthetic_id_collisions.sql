SELECT 'legacy' || bikeid || starttime AS ride_id, count(DISTINCT (bikeid, starttime)) AS pairs, count(*) AS rows
FROM trips_raw_legacy
WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (bikeid, starttime)) > 1
