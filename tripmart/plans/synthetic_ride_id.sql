SELECT DISTINCT bikeid, starttime, 'legacy' || bikeid || starttime AS ride_id
FROM trips_raw_legacy
