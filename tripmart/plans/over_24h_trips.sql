SELECT ride_id, schema_era, start_station_id, end_station_id, started_at, ended_at,
       trip_duration_seconds, rider_type, bike_id
FROM silver_trips
WHERE is_over24hour_trip
