-- As silver_trips, but trips without a start or end station stay.
SELECT
    ride_id, rideable_type, started_at, ended_at, trip_duration_seconds,
    start_station_id, start_station_name, start_lat, start_lng,
    end_station_id, end_station_name, end_lat, end_lng,
    rider_type, bike_id, source_file, ingestion_timestamp, schema_era,
    (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS is_complete_trip,
    COALESCE(trip_duration_seconds > 86400, FALSE) AS is_over24hour_trip
FROM keep_latest
WHERE trip_duration_seconds > 0
  AND start_lat BETWEEN 40.4 AND 41.0 AND start_lng BETWEEN -74.3 AND -73.6
  AND end_lat BETWEEN 40.4 AND 41.0 AND end_lng BETWEEN -74.3 AND -73.6
  AND (schema_era <> 'current' OR started_at >= TIMESTAMP '2020-01-01 00:00:00')
  AND started_at < ended_at
