SELECT * FROM union_eras WHERE trip_duration_seconds > 0
