SELECT * FROM union_eras WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
