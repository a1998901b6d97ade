SELECT bike_id, from_station_id, start_station_id AS to_station_id, moved_after, started_at AS moved_before, ride_id AS next_ride_id
FROM (
  SELECT *, lag(end_station_id) OVER trips AS from_station_id, lag(ended_at) OVER trips AS moved_after
  FROM silver_trips
  WHERE is_complete_trip AND NOT is_over24hour_trip AND bike_id IS NOT NULL
  WINDOW trips AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
)
WHERE from_station_id <> start_station_id
