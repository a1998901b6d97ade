SELECT ride_id, trip_duration_seconds,
       COALESCE(trip_duration_seconds > 86400, FALSE) AS is_over24hour_trip
FROM union_eras
