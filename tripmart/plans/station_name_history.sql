WITH events AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, started_at AS seen FROM silver_trips
  UNION ALL
  SELECT end_station_id, end_station_name, ended_at FROM silver_trips
)
SELECT station_id, station_name, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS events,
       row_number() OVER (PARTITION BY station_id ORDER BY max(seen) DESC, station_name DESC) = 1 AS is_current
FROM events
WHERE station_name IS NOT NULL
GROUP BY station_id, station_name
