SELECT ride_id AS value, CAST(count(*) AS BIGINT) AS n
FROM trips_raw_current
WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING count(*) > 1
