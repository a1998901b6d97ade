SELECT ride_id, start_station_id, end_station_id,
       (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS is_complete_trip
FROM union_eras
