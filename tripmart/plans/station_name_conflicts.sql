SELECT station_id, activity_date, list_sort(list(DISTINCT station_name)) AS names, count(DISTINCT station_name)::INT AS n_names
FROM (
  SELECT start_station_id AS station_id, start_station_name AS station_name, started_at::DATE AS activity_date
  FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
  UNION ALL
  SELECT end_station_id, end_station_name, ended_at::DATE
  FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
)
WHERE station_name IS NOT NULL
GROUP BY station_id, activity_date
HAVING count(DISTINCT station_name) > 1
