SELECT ride_id, source_file, trip_duration_seconds
FROM union_eras
WHERE trip_duration_seconds < 1 OR trip_duration_seconds > 999999999
